WITH cases AS (
    SELECT DISTINCT
        client_id, trigger_type, year(trigger_day) * 12 + month(trigger_day) - 1 AS fired
    FROM dated_triggers
    WHERE client_id IS NOT NULL
        AND trigger_type IS NOT NULL
        AND date_diff('month', trigger_day, (SELECT max(reporting_date) FROM client_revenue)) >= 3
),
sums AS (
    SELECT
        trigger_type,
        coalesce(sum(total) FILTER (fired - month_no BETWEEN 1 AND 3), 0) AS earlier,
        coalesce(sum(total) FILTER (month_no - fired BETWEEN 1 AND 3), 0) AS later
    FROM cases
    LEFT JOIN monthly_totals USING (client_id)
    GROUP BY client_id, trigger_type, fired
)
SELECT
    trigger_type,
    count(*) AS case_count,
    sum(earlier)::DOUBLE / count(*) AS avg_before,
    sum(later)::DOUBLE / count(*) AS avg_after,
    count(*) FILTER (later < earlier) AS declined_cases
FROM sums
GROUP BY trigger_type
