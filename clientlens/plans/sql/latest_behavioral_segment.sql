SELECT DISTINCT client_id, cluster_id AS behavioral_segment
FROM segmentation_score
WHERE seg_score_id = 1 AND reporting_date = (SELECT time_zero FROM clv_dates)
