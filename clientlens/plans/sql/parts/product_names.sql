-- The least name listed for each product.
SELECT product_id, min(product_name) AS product_name
FROM product_dict
GROUP BY ALL
