SELECT
    client_id,
    reporting_date,
    product_id,
    product_name,
    product_names.product_id IS NOT NULL AS in_dictionary,
    revenue::DOUBLE AS revenue
FROM client_revenue
LEFT JOIN product_names USING (product_id)
