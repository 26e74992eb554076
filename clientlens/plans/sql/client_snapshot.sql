SELECT
    client_id,
    reporting_date,
    micro_segment_id AS clv_cohort,
    current_clv::DOUBLE AS clv,
    cluster_id AS behavioral_segment,
    business_segment_id,
    permanent_address_state_id,
    permanent_address_zip_id,
    product_id AS product,
    (SELECT count(DISTINCT product_id) FROM client_revenue)::INTEGER AS indicator_count
FROM (SELECT * FROM clv_projection WHERE reporting_date = (SELECT time_zero FROM clv_dates))
LEFT JOIN client_business_segment USING (client_id, reporting_date)
LEFT JOIN (SELECT * FROM segmentation_score WHERE seg_score_id = 1)
    USING (client_id, reporting_date)
LEFT JOIN client_revenue USING (client_id, reporting_date)
LEFT JOIN greatest_addresses USING (client_id)
