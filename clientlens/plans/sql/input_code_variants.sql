WITH codes (table_name, column_name, code) AS (
    SELECT 'client_revenue', 'product_id', product_id FROM client_revenue
    UNION ALL
    SELECT 'client_business_segment', 'business_segment_id', business_segment_id
    FROM client_business_segment
    UNION ALL
    SELECT 'clv_projection', 'type_of_observation', type_of_observation FROM clv_projection
    UNION ALL
    SELECT 'trigger_data', 'trigger_type', trigger_type FROM trigger_data
    UNION ALL
    SELECT 'trigger_details', 'status', status FROM trigger_details
)
SELECT
    table_name,
    column_name,
    code,
    first(code) OVER (
        PARTITION BY table_name, lower(regexp_replace(code, '[^\p{L}\p{N}\p{So}]', '', 'g'))
        ORDER BY count(*) DESC, code
    ) AS usual_code,
    count(*) AS row_count
FROM codes
WHERE code IS NOT NULL
GROUP BY table_name, column_name, code
QUALIFY code <> usual_code
