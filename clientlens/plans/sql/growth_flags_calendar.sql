WITH aged AS (
    SELECT
        client_id,
        total,
        (SELECT max(month_no) FROM monthly_totals) - month_no AS age,
        unnest([3, 6, 9, 12]) AS horizon
    FROM monthly_totals
),
flags AS (
    SELECT
        client_id,
        horizon,
        coalesce(sum(total) FILTER (age = 0), 0) AS latest,
        CASE WHEN max(age) >= 2 * horizon - 1 THEN
            coalesce(sum(total) FILTER (age < horizon), 0)
            > coalesce(sum(total) FILTER (age >= horizon AND age < 2 * horizon), 0)
        END::INTEGER AS flag
    FROM aged
    GROUP BY client_id, horizon
)
SELECT
    client_id,
    (SELECT last_day(max(reporting_date)) FROM dated_revenue) AS reporting_date,
    max(latest)::DOUBLE AS sum_revenue,
    max(flag) FILTER (horizon = 3) AS flag_3months,
    max(flag) FILTER (horizon = 6) AS flag_6months,
    max(flag) FILTER (horizon = 9) AS flag_9months,
    max(flag) FILTER (horizon = 12) AS flag_12months
FROM flags
GROUP BY client_id
