SELECT
    trigger_type,
    count(DISTINCT trigger_id) AS trigger_count,
    count(DISTINCT d.trigger_id) AS followed_up,
    count(DISTINCT trigger_id) FILTER (step = 'ASSIGNED') AS assigned,
    count(DISTINCT trigger_id) FILTER (step = 'CONTACTED') AS contacted,
    count(DISTINCT trigger_id) FILTER (step = 'ACCEPTED') AS accepted,
    count(DISTINCT trigger_id) FILTER (step = 'DECLINED') AS declined,
    count(DISTINCT trigger_id) FILTER (step = 'EXPIRED') AS expired,
    accepted / trigger_count AS acceptance_rate
FROM (SELECT DISTINCT trigger_id, trigger_type FROM trigger_data)
LEFT JOIN (SELECT trigger_id, upper(trim(status, ' ')) AS step FROM trigger_details) AS d
    USING (trigger_id)
GROUP BY trigger_type
