WITH valued AS (
    SELECT client_id, reporting_date, max(micro_segment_id) AS clv_cohort, max(current_clv) AS clv
    FROM clv_projection
    WHERE type_of_observation = 'Historical'
    GROUP BY ALL
)
SELECT
    reporting_date,
    clv_cohort,
    count(*) AS client_count,
    count(score) AS scored_clients,
    sum(clv)::DOUBLE AS total_clv,
    sum(clv::DECIMAL(30, 2) * score::DECIMAL(7, 6))::DOUBLE AS clv_at_risk
FROM valued
LEFT JOIN daily_scores USING (client_id, reporting_date)
WHERE clv IS NOT NULL
GROUP BY ALL
