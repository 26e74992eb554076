SELECT
    client_id,
    count(DISTINCT model_id) FILTER (
        reporting_date = (SELECT max(reporting_date) FROM current_scored)
    ) AS model_count,
    count(DISTINCT reporting_date) FILTER (model_id = 2 AND scores IS NOT NULL) AS scored_dates,
    max(reporting_date) FILTER (model_id = 2 AND scores IS NOT NULL) AS last_scored_date
FROM current_scored
GROUP BY client_id
