WITH judged AS (
    SELECT
        *,
        bool_and(epoch_us(published_at) - epoch_us(triggered_at) > 24 * 3600000000)
            OVER (PARTITION BY trigger_day, trigger_type, trigger_id) AS is_late
    FROM dated_triggers
    WHERE triggered_at IS NOT NULL
)
SELECT
    trigger_day,
    trigger_type,
    count(DISTINCT trigger_id) AS trigger_count,
    count(DISTINCT client_id) AS client_count,
    count(DISTINCT trigger_id) FILTER (is_late) AS late_count
FROM judged
GROUP BY ALL
