WITH held AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY reporting_month, product_id) AS holders,
        count(DISTINCT client_id) OVER (PARTITION BY reporting_month) AS everyone
    FROM (
        SELECT DISTINCT last_day(reporting_date) AS reporting_month, client_id, product_id
        FROM dated_revenue
        WHERE product_id IS NOT NULL
    )
)
SELECT
    reporting_month,
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS both_clients,
    count(*) / max(a.holders) AS confidence,
    count(*) / max(a.holders) / (max(b.holders) / max(b.everyone)) AS lift
FROM held AS a
JOIN held AS b USING (reporting_month, client_id)
WHERE a.product_id <> b.product_id
GROUP BY ALL
