SELECT * REPLACE (clv::DOUBLE AS clv)
FROM (
    SELECT DISTINCT
        v.client_id, v.reporting_date, v.clv_cohort, v.clv,
        b.business_segment_id, s.cluster_id AS behavioral_segment
    FROM placed_valuations AS v
    LEFT JOIN client_business_segment AS b
        ON b.client_id = v.client_id AND b.reporting_date = v.recorded_on
    LEFT JOIN segmentation_score AS s
        ON s.client_id = v.client_id AND s.reporting_date = v.recorded_on
)
