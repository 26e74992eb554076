SELECT client_id, reporting_date, sum(revenue)::DOUBLE AS revenue
FROM client_revenue
GROUP BY ALL
