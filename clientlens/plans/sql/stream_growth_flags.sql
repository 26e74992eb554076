SELECT *
FROM flag_history
QUALIFY reporting_date = max(reporting_date) OVER (PARTITION BY client_id)
