SELECT sum(total)::DOUBLE / count(total) AS average_revenue, clv_cohort
FROM value_timeline
LEFT JOIN daily_totals USING (client_id, reporting_date)
WHERE reporting_date
    BETWEEN (SELECT max(reporting_date) - INTERVAL 12 MONTH FROM client_revenue)
    AND (SELECT max(reporting_date) FROM client_revenue)
GROUP BY clv_cohort
