SELECT
    'LandingPageData_Grow_Flags' AS target,
    count(*) AS row_count,
    count(DISTINCT client_id) AS client_count
FROM growth_flags_latest
UNION ALL SELECT 'TransitionMatrix', count(*), NULL FROM transition_matrix
UNION ALL SELECT 'Churn_Data', count(*), count(DISTINCT client_id) FROM churn_data
UNION ALL SELECT 'ChurnFlag', count(*), count(DISTINCT client_id) FROM churn_flag
UNION ALL SELECT 'Prod_Rev', count(*), count(DISTINCT client_id) FROM product_revenue
UNION ALL SELECT 'CLV_Data', count(*), count(DISTINCT client_id) FROM clv_data
UNION ALL SELECT 'Client_Time0', count(*), count(DISTINCT client_id) FROM client_snapshot
UNION ALL SELECT 'Avg_Rev_Cohort', count(*), NULL FROM avg_revenue_by_cohort
UNION ALL SELECT 'AvgCLVData', count(*), NULL FROM avg_clv_by_cohort
