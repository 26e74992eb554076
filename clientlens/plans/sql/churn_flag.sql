SELECT client_id, reporting_date, flag AS churn_flag
FROM current_scored
WHERE model_id = 2
