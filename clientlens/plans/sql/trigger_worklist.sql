WITH fired AS (
    SELECT DISTINCT trigger_id, client_id, trigger_type, triggered_at, trigger_day
    FROM dated_triggers
),
follow_ups AS (
    SELECT *, count(*) OVER (PARTITION BY trigger_id) AS entries
    FROM (SELECT DISTINCT * FROM trigger_details)
    QUALIFY row_number() OVER (
        PARTITION BY trigger_id
        ORDER BY recorded_at DESC NULLS LAST, status DESC NULLS LAST, note DESC NULLS LAST
    ) = 1
)
SELECT
    trigger_id,
    client_id,
    trigger_type,
    triggered_at,
    coalesce(entries, 0) AS detail_count,
    status,
    note,
    (
        SELECT arg_max(score, reporting_date)::DOUBLE
        FROM daily_scores AS s
        WHERE s.client_id = fired.client_id AND s.reporting_date < fired.trigger_day
    ) AS churn_score
FROM fired
LEFT JOIN follow_ups USING (trigger_id)
