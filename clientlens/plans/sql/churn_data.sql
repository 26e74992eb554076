SELECT client_id, reporting_date, model_id, scores::DOUBLE AS churn_score
FROM current_scored
WHERE model_id = 2
