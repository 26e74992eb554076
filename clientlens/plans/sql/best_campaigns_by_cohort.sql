WITH options AS (
    SELECT
        clv_cohort_from AS clv_cohort,
        campaign_id,
        clients,
        floor(sum(gain) * 100 + 0.5) / 100 AS per_client
    FROM campaign_gains
    GROUP BY ALL
)
SELECT
    clv_cohort,
    (row_number() OVER (PARTITION BY clv_cohort ORDER BY per_client DESC, campaign_id))::INTEGER
        AS campaign_rank,
    campaign_id,
    clients AS client_count,
    per_client AS gain_per_client
FROM options
WHERE per_client > 0
QUALIFY campaign_rank <= 3
