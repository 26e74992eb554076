SELECT
    client_id,
    reporting_date,
    product_id AS product,
    product_name,
    revenue::DOUBLE AS revenue,
    (revenue * 0.3)::DOUBLE AS profit
FROM dated_revenue
LEFT JOIN product_names USING (product_id)
