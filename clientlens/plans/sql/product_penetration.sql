WITH cells AS (
    SELECT
        clv_cohort,
        count(*) AS cohort_clients,
        unnest((SELECT list(DISTINCT product_id) FROM client_revenue WHERE product_id IS NOT NULL))
            AS product_id
    FROM valued_clients
    GROUP BY clv_cohort
),
held AS (
    SELECT DISTINCT client_id, clv_cohort, product_id
    FROM valued_clients
    JOIN client_revenue USING (client_id, reporting_date)
)
SELECT
    cells.clv_cohort,
    cells.product_id,
    cohort_clients,
    count(client_id) AS holders,
    count(client_id) / cohort_clients AS penetration
FROM cells
LEFT JOIN held
    ON held.product_id = cells.product_id AND held.clv_cohort IS NOT DISTINCT FROM cells.clv_cohort
GROUP BY cells.clv_cohort, cells.product_id, cohort_clients
