WITH valued AS (
    SELECT client_id, reporting_date, count(*) AS valuations FROM value_timeline GROUP BY ALL
)
SELECT
    last_day(reporting_date) AS reporting_month,
    CASE
        WHEN valuations IS NULL THEN 'revenue_only'
        WHEN place IS NULL THEN 'timeline_only'
        WHEN valuations = 1 THEN 'matched'
        ELSE 'multiplied'
    END AS status,
    count(*) AS pair_count,
    coalesce(sum(valuations), 0)::BIGINT AS timeline_rows,
    coalesce(sum(total), 0)::DOUBLE AS revenue
FROM daily_totals
FULL JOIN valued USING (client_id, reporting_date)
GROUP BY ALL
