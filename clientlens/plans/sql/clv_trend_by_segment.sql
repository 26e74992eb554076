WITH members AS (
    SELECT client_id, reporting_date, business_segment_id, behavioral_segment, max(clv) AS clv
    FROM value_timeline
    GROUP BY ALL
)
SELECT
    reporting_date,
    business_segment_id,
    behavioral_segment,
    reporting_date >= (SELECT split_date FROM clv_dates) AS projected,
    count(*) AS client_count,
    sum(clv)::DOUBLE AS total_clv,
    sum(clv)::DOUBLE / count(clv) AS avg_clv
FROM members
GROUP BY reporting_date, business_segment_id, behavioral_segment
