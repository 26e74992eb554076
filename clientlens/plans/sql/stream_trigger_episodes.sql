WITH paused AS (
    SELECT
        *,
        epoch_us(triggered_at)
        - lag(epoch_us(triggered_at)) OVER (PARTITION BY client_id ORDER BY triggered_at) AS pause
    FROM trigger_data
    WHERE client_id IS NOT NULL AND triggered_at IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > 48 * 3600000000)
            OVER (PARTITION BY client_id ORDER BY triggered_at) AS episode
    FROM paused
)
SELECT
    client_id,
    min(triggered_at) AS started_at,
    max(triggered_at) AS ended_at,
    count(DISTINCT trigger_id) AS trigger_count,
    count(DISTINCT trigger_type) AS type_count
FROM numbered
GROUP BY client_id, episode
