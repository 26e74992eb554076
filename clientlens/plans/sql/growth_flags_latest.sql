SELECT *
FROM flag_history
WHERE reporting_date = (SELECT max(reporting_date) FROM client_revenue)
