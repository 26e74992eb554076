-- The chance of each move without a campaign; a cohort without moves keeps its clients.
WITH weights AS (
    SELECT clv_cohort_from AS origin, clv_cohort_to AS target, avg(probability_before) AS weight
    FROM campaign_transition
    WHERE clv_cohort_from IS NOT NULL AND clv_cohort_to IS NOT NULL
    GROUP BY ALL
    HAVING sum(probability_before) > 0
),
cohorts AS (
    SELECT target AS cohort FROM weights
    UNION
    SELECT clv_cohort FROM valued_clients WHERE clv_cohort IS NOT NULL
)
SELECT origin, target, weight / sum(weight) OVER (PARTITION BY origin) AS chance FROM weights
UNION ALL
SELECT cohort, cohort, 1 FROM cohorts WHERE cohort NOT IN (SELECT origin FROM weights)
