WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY client_id ORDER BY reporting_date)
        - row_number() OVER (PARTITION BY client_id, business_segment_id ORDER BY reporting_date)
            AS island
    FROM daily_segments
)
SELECT
    client_id,
    min(reporting_date) AS valid_from,
    lead(min(reporting_date)) OVER (PARTITION BY client_id ORDER BY min(reporting_date))
        AS valid_to,
    business_segment_id,
    count(*) AS date_count
FROM islands
GROUP BY client_id, business_segment_id, island
