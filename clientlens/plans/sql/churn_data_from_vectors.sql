SELECT
    client_id,
    reporting_date,
    model_id,
    CASE WHEN isfinite(score_vector[2]) THEN score_vector[2] END AS churn_score
FROM current_scored
WHERE model_id = 3
