WITH totals AS (
    SELECT 'old' AS edition, client_id, reporting_date, sum(revenue) AS total
    FROM dated_revenue
    WHERE loaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
    GROUP BY ALL
    UNION ALL
    SELECT 'new', client_id, reporting_date, total FROM daily_totals
),
flags AS (
    SELECT
        *,
        (
            sum(total) OVER (history ROWS BETWEEN horizon - 1 PRECEDING AND CURRENT ROW)
            > sum(total) OVER (history ROWS BETWEEN 2 * horizon - 1 PRECEDING AND horizon PRECEDING)
        )::INTEGER AS flag
    FROM (SELECT *, unnest([3, 6, 9, 12]) AS horizon FROM totals)
    WINDOW history AS (PARTITION BY edition, horizon, client_id ORDER BY reporting_date)
)
SELECT client_id, reporting_date, horizon, earlier.flag AS old_flag, later.flag AS new_flag
FROM flags AS earlier
JOIN flags AS later USING (client_id, reporting_date, horizon)
WHERE earlier.edition = 'old' AND later.edition = 'new' AND earlier.flag IS DISTINCT FROM later.flag
