WITH clusters AS (
    SELECT client_id, reporting_date, max(cluster_id) AS behavioral_segment
    FROM segmentation_score
    WHERE seg_score_id = 1
    GROUP BY ALL
),
held AS (
    SELECT client_id, reporting_date, list_sort(list(DISTINCT product_id)) AS products
    FROM client_revenue
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    client_id,
    reporting_date,
    clv_cohort,
    clv::DOUBLE AS clv,
    behavioral_segment,
    business_segment_id,
    permanent_address_state_id,
    permanent_address_zip_id,
    coalesce(products, []) AS products
FROM valued_clients
LEFT JOIN clusters USING (client_id, reporting_date)
LEFT JOIN daily_segments USING (client_id, reporting_date)
LEFT JOIN held USING (client_id, reporting_date)
LEFT JOIN greatest_addresses USING (client_id)
