SELECT
    grouping(reporting_year, product_id, business_segment_id)::INTEGER AS total_level,
    reporting_year,
    product_id,
    business_segment_id,
    sum(revenue)::DOUBLE AS revenue,
    sum(revenue * 0.3)::DOUBLE AS profit,
    count(DISTINCT client_id) AS client_count
FROM (SELECT *, year(reporting_date)::INTEGER AS reporting_year FROM client_revenue)
LEFT JOIN daily_segments USING (client_id, reporting_date)
GROUP BY CUBE (reporting_year, product_id, business_segment_id)
HAVING count(*) > 0
