WITH outcomes AS (
    SELECT client_id, reporting_date, max(flag) AS churned
    FROM scored_data
    WHERE sample_id = 1 AND flag IN (0, 1)
    GROUP BY ALL
),
cases AS (
    SELECT
        unnest([3, 6, 9, 12]) AS horizon,
        unnest([flag_3months, flag_6months, flag_9months, flag_12months]) AS growth_flag,
        churned
    FROM flag_history
    JOIN outcomes USING (client_id, reporting_date)
)
SELECT
    horizon,
    growth_flag,
    count(*) AS case_count,
    sum(churned)::BIGINT AS churner_count,
    avg(churned) AS churn_rate,
    avg(churned) / (SELECT nullif(avg(churned), 0) FROM cases) AS lift
FROM cases
GROUP BY horizon, growth_flag
