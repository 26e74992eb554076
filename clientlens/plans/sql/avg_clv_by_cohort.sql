SELECT clv_cohort, sum(clv)::DOUBLE / count(clv) AS avg_clv
FROM value_timeline
WHERE reporting_date = (SELECT max(reporting_date) FROM client_revenue)
GROUP BY clv_cohort
