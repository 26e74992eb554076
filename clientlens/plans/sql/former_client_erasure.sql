WITH lapsed AS (
    SELECT client_id FROM client_revenue
    WHERE client_id IS NOT NULL
    GROUP BY client_id
    HAVING date_diff('month', max(reporting_date), (SELECT max(reporting_date) FROM client_revenue)) >= 12
),
owners (table_name, client_id) AS (
    SELECT 'client_revenue', client_id FROM client_revenue
    UNION ALL SELECT 'client_master', client_id FROM client_master
    UNION ALL SELECT 'client_business_segment', client_id FROM client_business_segment
    UNION ALL SELECT 'segmentation_score', client_id FROM segmentation_score
    UNION ALL SELECT 'clv_projection', client_id FROM clv_projection
    UNION ALL SELECT 'scored_data', client_id FROM scored_data
    UNION ALL SELECT 'trigger_data', client_id FROM trigger_data
    UNION ALL SELECT 'LandingPageData_Grow_Flags', client_id FROM growth_flags_latest
    UNION ALL SELECT 'Churn_Data', client_id FROM churn_data
    UNION ALL SELECT 'ChurnFlag', client_id FROM churn_flag
    UNION ALL SELECT 'Prod_Rev', client_id FROM product_revenue
    UNION ALL SELECT 'CLV_Data', client_id FROM clv_data
    UNION ALL SELECT 'Client_Time0', client_id FROM client_snapshot
)
SELECT
    table_name,
    count(lapsed.client_id) AS rows_erased,
    count(owners.table_name) - rows_erased AS rows_kept,
    count(DISTINCT lapsed.client_id) AS clients_erased
FROM unnest([
    'client_revenue', 'client_master', 'client_business_segment', 'segmentation_score',
    'clv_projection', 'scored_data', 'trigger_data', 'LandingPageData_Grow_Flags', 'Churn_Data',
    'ChurnFlag', 'Prod_Rev', 'CLV_Data', 'Client_Time0'
]) AS stored (table_name)
LEFT JOIN owners USING (table_name)
LEFT JOIN lapsed USING (client_id)
GROUP BY table_name
UNION ALL
SELECT 'trigger_details', count(theirs.trigger_id), count(*) - count(theirs.trigger_id), NULL
FROM trigger_details
LEFT JOIN (SELECT DISTINCT trigger_id FROM trigger_data JOIN lapsed USING (client_id)) AS theirs
    USING (trigger_id)
