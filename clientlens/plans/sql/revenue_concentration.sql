WITH clients AS (
    SELECT client_id, sum(revenue) AS total
    FROM dated_revenue
    WHERE month_no > (SELECT max(month_no) - 12 FROM dated_revenue)
    GROUP BY ALL
    HAVING sum(revenue) > 0
)
SELECT
    client_id,
    total::DOUBLE AS revenue,
    rank() OVER (ORDER BY total DESC) AS revenue_rank,
    (sum(total) OVER (ORDER BY total DESC))::DOUBLE / (sum(total) OVER ())::DOUBLE
        AS cumulative_share
FROM clients
