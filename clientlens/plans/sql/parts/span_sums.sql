-- The sums of the last N and of the previous N totals.
SELECT
    *,
    sum(total) OVER (history ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS last3,
    sum(total) OVER (history ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING) AS previous3,
    sum(total) OVER (history ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS last6,
    sum(total) OVER (history ROWS BETWEEN 11 PRECEDING AND 6 PRECEDING) AS previous6,
    sum(total) OVER (history ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS last9,
    sum(total) OVER (history ROWS BETWEEN 17 PRECEDING AND 9 PRECEDING) AS previous9,
    sum(total) OVER (history ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS last12,
    sum(total) OVER (history ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING) AS previous12
FROM daily_totals
WINDOW history AS (PARTITION BY client_id ORDER BY reporting_date)
