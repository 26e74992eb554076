WITH delivered (table_name, client_id, reporting_date) AS (
    SELECT 'client_revenue', client_id, reporting_date FROM client_revenue
    UNION ALL
    SELECT 'client_business_segment', client_id, reporting_date FROM client_business_segment
    UNION ALL
    SELECT 'segmentation_score', client_id, reporting_date FROM segmentation_score
    UNION ALL
    SELECT 'clv_projection', client_id, reporting_date FROM clv_projection
    UNION ALL
    SELECT 'scored_data', client_id, reporting_date FROM scored_data
),
numbered AS (
    SELECT *, year(reporting_date) * 12 + month(reporting_date) - 1 AS month_no FROM delivered
),
awaited AS (
    SELECT
        unnest([
            'client_revenue', 'client_business_segment', 'segmentation_score', 'clv_projection',
            'scored_data'
        ]) AS table_name,
        max(month_no) AS month_no
    FROM numbered
    WHERE numbered.table_name <> 'clv_projection'
),
calendar AS (
    SELECT table_name, unnest(range(min(month_no), max(month_no) + 1)) AS month_no
    FROM (SELECT table_name, month_no FROM numbered UNION ALL FROM awaited)
    GROUP BY table_name
)
SELECT
    table_name,
    last_day(make_date(month_no // 12, month_no % 12 + 1, 1)) AS reporting_month,
    count(reporting_date) AS row_count,
    count(DISTINCT client_id) AS client_count,
    row_count / nullif(lag(row_count) OVER (PARTITION BY table_name ORDER BY month_no), 0) - 1
        AS change
FROM calendar
LEFT JOIN numbered USING (table_name, month_no)
GROUP BY table_name, month_no
