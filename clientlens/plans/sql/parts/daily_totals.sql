-- Revenue per client and date, and the place of the date in the client's history.
SELECT
    client_id,
    reporting_date,
    sum(revenue) AS total,
    row_number() OVER (PARTITION BY client_id ORDER BY reporting_date) AS place
FROM dated_revenue
GROUP BY client_id, reporting_date
