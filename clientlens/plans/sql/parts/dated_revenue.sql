-- Revenue rows with a client and a date, and the number of their calendar month.
SELECT *, year(reporting_date) * 12 + month(reporting_date) - 1 AS month_no
FROM client_revenue
WHERE client_id IS NOT NULL AND reporting_date IS NOT NULL
