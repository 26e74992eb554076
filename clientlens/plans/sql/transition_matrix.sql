SELECT
    clv_cohort_from,
    clv_cohort_to,
    sum(probability_before)::DOUBLE / count(probability_before) AS probability
FROM campaign_transition
GROUP BY ALL
