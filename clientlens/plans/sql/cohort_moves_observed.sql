WITH monthly AS (
    SELECT
        client_id,
        year(reporting_date) * 12 + month(reporting_date) AS month_no,
        max(micro_segment_id) AS cohort
    FROM clv_projection
    WHERE type_of_observation = 'Historical' AND micro_segment_id IS NOT NULL
    GROUP BY ALL
),
observed AS (
    SELECT earlier.cohort AS clv_cohort_from, later.cohort AS clv_cohort_to, count(*) AS seen
    FROM monthly AS earlier
    JOIN monthly AS later
        ON later.client_id = earlier.client_id AND later.month_no = earlier.month_no + 1
    GROUP BY ALL
)
SELECT
    clv_cohort_from,
    clv_cohort_to,
    coalesce(seen, 0) AS moves,
    coalesce(seen, 0) / sum(seen) OVER (PARTITION BY clv_cohort_from) AS observed_probability,
    probability AS modelled_probability
FROM observed
FULL JOIN transition_matrix USING (clv_cohort_from, clv_cohort_to)
WHERE clv_cohort_from IS NOT NULL AND clv_cohort_to IS NOT NULL
