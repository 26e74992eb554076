SELECT
    t.trigger_id,
    t.triggered_at,
    count(d.recorded_at) AS response_count,
    min(d.recorded_at) AS first_response_at
FROM (SELECT DISTINCT trigger_id, triggered_at FROM trigger_data) AS t
LEFT JOIN (SELECT DISTINCT trigger_id, recorded_at, status FROM trigger_details) AS d
    ON d.trigger_id = t.trigger_id
    AND epoch_us(d.recorded_at) - epoch_us(t.triggered_at) BETWEEN 0 AND 72 * 3600000000
WHERE t.triggered_at IS NOT NULL
GROUP BY ALL
