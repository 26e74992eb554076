-- Frequent sets are grown one product at a time, in code point order, with the clients they suit.
WITH RECURSIVE recent AS (
    SELECT client_id, product_id
    FROM dated_revenue
    WHERE product_id IS NOT NULL
    QUALIFY month_no > max(month_no) OVER () - 12
),
holders AS MATERIALIZED (
    SELECT
        product_id,
        list(DISTINCT client_id) AS holding,
        (SELECT count(DISTINCT client_id) FROM recent) AS baskets
    FROM recent
    GROUP BY product_id
),
frequent (products, clients) AS (
    SELECT [product_id], holding FROM holders
    UNION ALL
    SELECT list_append(products, product_id), list_intersect(clients, holding) AS shared
    FROM frequent
    JOIN holders ON product_id > products[-1]
    WHERE len(shared) >= 5 AND len(shared) * 200 >= baskets
)
SELECT
    products,
    len(products)::INTEGER AS bundle_size,
    len(clients) AS client_count,
    len(clients) / (SELECT max(baskets) FROM holders) AS support
FROM frequent
WHERE len(products) >= 2
