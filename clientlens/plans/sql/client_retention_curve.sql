WITH active AS (
    SELECT *, min(month_no) OVER (PARTITION BY client_id) AS joined FROM monthly_totals
),
curves AS (
    SELECT
        joined,
        count(DISTINCT client_id) AS intake,
        unnest(range(joined, (SELECT max(month_no) + 1 FROM active))) AS month_no
    FROM active
    GROUP BY joined
)
SELECT
    last_day(make_date(joined // 12, joined % 12 + 1, 1)) AS first_month,
    (month_no - joined)::INTEGER AS months_since,
    intake,
    count(client_id) AS active_clients,
    count(client_id) / intake AS retention,
    coalesce(sum(total), 0)::DOUBLE AS revenue
FROM curves
LEFT JOIN active USING (joined, month_no)
GROUP BY joined, month_no, intake
