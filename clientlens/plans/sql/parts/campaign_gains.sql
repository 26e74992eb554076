-- Per campaign and usable move, the origin's clients and the value that each of them gains.
WITH cohorts AS (
    SELECT clv_cohort, count(*) AS clients, sum(clv)::DOUBLE / count(*) AS mean_clv
    FROM valued_clients
    WHERE clv_cohort IS NOT NULL AND clv IS NOT NULL
    GROUP BY ALL
)
SELECT
    campaign_id,
    clv_cohort_from,
    origin.clients,
    avg(probability_after - probability_before) * target.mean_clv AS gain
FROM campaign_transition
JOIN cohorts AS origin ON origin.clv_cohort = clv_cohort_from
JOIN cohorts AS target ON target.clv_cohort = clv_cohort_to
WHERE probability_before IS NOT NULL AND probability_after IS NOT NULL
GROUP BY campaign_id, clv_cohort_from, clv_cohort_to, origin.clients, target.mean_clv
