SELECT
    client_id,
    reporting_date,
    sum(revenue)::DOUBLE AS revenue,
    count(*) AS row_count,
    CASE
        WHEN min(loaded_at) >= TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 'inserted'
        WHEN max(loaded_at) >= TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 'updated'
        ELSE 'unchanged'
    END AS status
FROM dated_revenue
GROUP BY client_id, reporting_date
