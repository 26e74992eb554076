WITH projected AS (
    SELECT client_id, reporting_date, max(current_clv) AS clv
    FROM clv_projection
    WHERE current_clv IS NOT NULL AND reporting_date > (SELECT time_zero FROM clv_dates)
    GROUP BY ALL
),
ends AS (
    SELECT
        client_id,
        max(reporting_date) AS final_date,
        last(clv ORDER BY reporting_date) AS final_value,
        first(reporting_date ORDER BY clv DESC, reporting_date) AS peak_date
    FROM projected
    GROUP BY client_id
)
SELECT
    client_id,
    clv::DOUBLE AS clv_now,
    final_date,
    final_value::DOUBLE AS clv_final,
    peak_date,
    (final_value::DECIMAL(20, 2) - clv)::DOUBLE AS clv_change,
    CASE
        WHEN final_value > clv THEN 'rising'
        WHEN final_value < clv THEN 'falling'
        WHEN final_value = clv THEN 'flat'
        ELSE 'unknown'
    END AS outlook
FROM valued_clients
LEFT JOIN ends USING (client_id)
WHERE clv IS NOT NULL
