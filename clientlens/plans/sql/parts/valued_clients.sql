-- One row per client valued at time zero, with its greatest cohort and greatest value.
SELECT client_id, reporting_date, max(micro_segment_id) AS clv_cohort, max(current_clv) AS clv
FROM clv_projection
WHERE reporting_date = (SELECT time_zero FROM clv_dates)
GROUP BY ALL
