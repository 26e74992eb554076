-- Time zero and the split date of the valuations.
SELECT
    max(reporting_date) FILTER (type_of_observation = 'Historical') AS time_zero,
    min(reporting_date) FILTER (type_of_observation = 'Future') AS split_date
FROM clv_projection
