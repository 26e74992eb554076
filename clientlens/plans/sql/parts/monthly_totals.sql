-- Revenue per client and calendar month, 0 where the month has rows but no amounts.
SELECT client_id, month_no, coalesce(sum(revenue), 0) AS total
FROM dated_revenue
GROUP BY ALL
