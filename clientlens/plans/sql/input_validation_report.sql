WITH verdicts (table_name, rule, is_bad) AS (
    SELECT 'client_revenue', 'null_client', list(client_id IS NULL) FROM client_revenue
    UNION ALL
    SELECT 'client_revenue', 'null_date', list(reporting_date IS NULL) FROM client_revenue
    UNION ALL
    SELECT 'client_revenue', 'null_amount', list(revenue IS NULL) FROM client_revenue
    UNION ALL
    SELECT 'client_revenue', 'unknown_product',
        list(product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_dict))
    FROM client_revenue
    UNION ALL
    SELECT 'client_revenue', 'unknown_client',
        list(client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM client_master))
    FROM client_revenue
    UNION ALL
    SELECT 'clv_projection', 'unknown_type',
        list(coalesce(type_of_observation, '') NOT IN ('Historical', 'Future'))
    FROM clv_projection
    UNION ALL
    SELECT 'clv_projection', 'history_after_split',
        list(
            type_of_observation = 'Historical'
            AND reporting_date >= (SELECT split_date FROM clv_dates)
        )
    FROM clv_projection
    UNION ALL
    SELECT 'scored_data', 'score_range', list(scores < 0 OR scores > 1) FROM scored_data
    UNION ALL
    SELECT 'campaign_transition', 'null_cohort',
        list(clv_cohort_from IS NULL OR clv_cohort_to IS NULL)
    FROM campaign_transition
    UNION ALL
    SELECT 'trigger_details', 'unknown_trigger',
        list(trigger_id NOT IN (SELECT trigger_id FROM trigger_data))
    FROM trigger_details
),
keyed (table_name, total_rows, key_count) AS (
    SELECT 'product_dict', count(*), count(DISTINCT product_id) FROM product_dict
    UNION ALL
    SELECT 'clv_projection', count(*), count(DISTINCT (client_id, reporting_date))
    FROM clv_projection
    UNION ALL
    SELECT 'client_business_segment', count(*), count(DISTINCT (client_id, reporting_date))
    FROM client_business_segment
    UNION ALL
    SELECT 'segmentation_score', count(*), count(DISTINCT (seg_score_id, client_id, reporting_date))
    FROM segmentation_score
    UNION ALL
    SELECT 'scored_data', count(*), count(DISTINCT (sample_id, model_id, client_id, reporting_date))
    FROM scored_data
)
SELECT
    table_name,
    rule,
    coalesce(len(is_bad), 0) AS total_rows,
    coalesce(len(list_filter(is_bad, lambda bad: bad)), 0) AS bad_rows
FROM verdicts
UNION ALL
SELECT table_name, 'repeated_key', total_rows, total_rows - key_count FROM keyed
