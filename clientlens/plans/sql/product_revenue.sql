SELECT
    client_id,
    reporting_date,
    product_id AS product,
    revenue::DOUBLE AS revenue,
    (revenue * 0.3)::DOUBLE AS profit
FROM client_revenue
