WITH RECURSIVE steps (step, cohort, clients) AS (
    SELECT 0, clv_cohort, count(*)::DOUBLE
    FROM valued_clients
    WHERE clv_cohort IS NOT NULL
    GROUP BY clv_cohort
    UNION ALL
    SELECT step + 1, target, sum(clients * chance)
    FROM steps
    JOIN modelled_chances ON origin = cohort
    WHERE step < 12
    GROUP BY step, target
),
cells AS (
    SELECT DISTINCT unnest(range(13)) AS step, origin AS cohort FROM modelled_chances
)
SELECT step::INTEGER AS step, cohort AS clv_cohort, coalesce(clients, 0) AS expected_clients
FROM cells
LEFT JOIN steps USING (step, cohort)
