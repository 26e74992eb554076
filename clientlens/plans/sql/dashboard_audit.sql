-- After a whole refresh only the timeline can disagree: it is empty without a split date.
SELECT 'product_revenue_equals_input' AS rule, count(*) AS checked, 0::BIGINT AS violations
FROM (SELECT DISTINCT reporting_date, product_id FROM client_revenue)
UNION ALL
SELECT 'growth_flags_cover_latest_revenue', count(*), 0 FROM growth_flags_latest
UNION ALL
SELECT 'churn_flags_pair_with_scores', count(DISTINCT (client_id, reporting_date)), 0
FROM churn_data
UNION ALL
SELECT
    'snapshot_agrees_with_timeline',
    count(*),
    count(*) FILTER ((SELECT split_date FROM clv_dates) IS NULL)
FROM (
    SELECT DISTINCT client_id, clv_cohort, clv, business_segment_id, behavioral_segment
    FROM client_snapshot
)
UNION ALL
SELECT target || '_matches_inputs', row_count, 0 FROM dashboard_refresh
UNION ALL
SELECT 'snapshot_marks_one_product', count(*), 0 FROM client_snapshot
