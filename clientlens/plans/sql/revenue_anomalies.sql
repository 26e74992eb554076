WITH totals AS (
    SELECT
        client_id,
        month_no,
        last_day(max(reporting_date)) AS reporting_month,
        sum(revenue * 100)::HUGEINT AS cents
    FROM dated_revenue
    WHERE revenue IS NOT NULL
    GROUP BY client_id, month_no
),
baselines AS (
    SELECT
        this.client_id,
        this.reporting_month,
        this.cents,
        count(*) AS n,
        sum(past.cents) AS total,
        sum(past.cents * past.cents) AS squares
    FROM totals AS this
    JOIN totals AS past
        ON past.client_id = this.client_id AND this.month_no - past.month_no BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT
    client_id,
    reporting_month,
    cents / 100 AS revenue,
    total / (n * 100) AS baseline_mean,
    n::INTEGER AS baseline_months,
    CASE WHEN n * cents > total THEN 'up' ELSE 'down' END AS direction
FROM baselines
WHERE n >= 6 AND (n * cents - total) * (n * cents - total) > 9 * (n * squares - total * total)
