WITH calendar AS (
    SELECT unnest(range(min(month_no), max(month_no) + 1)) AS month_no FROM monthly_totals
),
moves AS (
    SELECT month_no, this.total AS closing, previous.total AS opening, first_month
    FROM monthly_totals AS this
    FULL JOIN (SELECT client_id, month_no + 1 AS month_no, total FROM monthly_totals) AS previous
        USING (client_id, month_no)
    JOIN (SELECT client_id, min(month_no) AS first_month FROM monthly_totals GROUP BY ALL)
        USING (client_id)
)
SELECT
    last_day(make_date(month_no // 12, month_no % 12 + 1, 1)) AS reporting_month,
    coalesce(sum(opening), 0)::DOUBLE AS opening_revenue,
    coalesce(sum(closing) FILTER (month_no = first_month), 0)::DOUBLE AS new_revenue,
    coalesce(sum(closing) FILTER (month_no > first_month AND opening IS NULL), 0)::DOUBLE
        AS returned_revenue,
    coalesce(sum(closing - opening) FILTER (closing > opening), 0)::DOUBLE AS expansion,
    coalesce(sum(opening - closing) FILTER (closing < opening), 0)::DOUBLE AS contraction,
    coalesce(sum(opening) FILTER (closing IS NULL), 0)::DOUBLE AS lost_revenue,
    coalesce(sum(closing), 0)::DOUBLE AS closing_revenue
FROM calendar
LEFT JOIN moves USING (month_no)
GROUP BY month_no
