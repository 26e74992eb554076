SELECT
    CASE
        WHEN client_id IS NULL THEN 'no_client'
        WHEN reporting_date IS NULL THEN 'no_date'
        ELSE 'accepted'
    END AS outcome,
    last_day(reporting_date) AS reporting_month,
    count(*) AS row_count,
    sum(revenue)::DOUBLE AS revenue
FROM client_revenue
GROUP BY ALL
