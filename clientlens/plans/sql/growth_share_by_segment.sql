WITH flags AS (
    SELECT
        client_id,
        reporting_date,
        unnest([3, 6, 9, 12]) AS horizon,
        unnest([flag_3months, flag_6months, flag_9months, flag_12months]) AS flag
    FROM flag_history
)
SELECT
    reporting_date,
    business_segment_id,
    horizon,
    count(*) FILTER (flag = 1) AS growing,
    count(*) FILTER (flag = 0) AS not_growing,
    count(*) FILTER (flag IS NULL) AS undecided,
    avg(flag) AS growing_share
FROM flags
LEFT JOIN daily_segments USING (client_id, reporting_date)
GROUP BY ALL
