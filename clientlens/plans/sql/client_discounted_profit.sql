-- Sums the first 4,000 periods; what follows is discounted below the precision of a double.
WITH RECURSIVE clients AS (
    SELECT client_id, clv_cohort, (coalesce(total, 0) * 0.3)::DOUBLE AS current_profit
    FROM valued_clients
    LEFT JOIN daily_totals USING (client_id, reporting_date)
    WHERE clv_cohort IS NOT NULL
),
moves AS MATERIALIZED (
    SELECT * FROM modelled_chances
),
expected (step, cohort, profit) AS (
    SELECT 0, clv_cohort, avg(current_profit) FROM clients GROUP BY clv_cohort
    UNION ALL
    SELECT step + 1, origin, 0.99 * sum(chance * profit)
    FROM expected
    JOIN moves ON target = cohort
    WHERE step < 4000
    GROUP BY step, origin
),
futures AS (
    SELECT cohort AS clv_cohort, sum(profit) AS future FROM expected WHERE step > 0 GROUP BY ALL
)
SELECT
    client_id,
    clv_cohort,
    current_profit,
    current_profit + coalesce(future, 0) AS discounted_profit
FROM clients
LEFT JOIN futures USING (clv_cohort)
