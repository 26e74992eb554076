WITH arrivals AS (
    SELECT
        last_day(reporting_date) AS reporting_month,
        date_diff('month', reporting_date, make_timestamp(epoch_us(loaded_at))::DATE)::INTEGER
            AS months_later,
        revenue,
        cume_dist() OVER (PARTITION BY reporting_month ORDER BY months_later) AS known_row_share,
        coalesce(sum(revenue) OVER (PARTITION BY reporting_month ORDER BY months_later), 0)::DOUBLE
            / nullif(sum(revenue) OVER (PARTITION BY reporting_month), 0)::DOUBLE AS known_share
    FROM dated_revenue
)
SELECT
    reporting_month,
    months_later,
    count(*) AS row_count,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue,
    known_share,
    known_row_share
FROM arrivals
GROUP BY reporting_month, months_later, known_share, known_row_share
