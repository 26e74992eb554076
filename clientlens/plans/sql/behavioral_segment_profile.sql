WITH members AS (
    SELECT seg_score_id, client_id, reporting_date, max(cluster_id) AS cluster_id
    FROM segmentation_score
    GROUP BY seg_score_id, client_id, reporting_date
    QUALIFY reporting_date = max(reporting_date) OVER (PARTITION BY seg_score_id)
),
takings AS (
    SELECT client_id, reporting_date, sum(revenue) AS total, count(DISTINCT product_id) AS products
    FROM client_revenue
    GROUP BY ALL
),
labels AS (
    SELECT seg_score_id, cluster_id, min(segment_name) AS segment_name
    FROM segmentation_dict
    GROUP BY ALL
)
SELECT
    seg_score_id,
    cluster_id,
    segment_name,
    count(*) AS client_count,
    coalesce(sum(total), 0)::DOUBLE AS revenue,
    avg(coalesce(products, 0)) AS avg_products
FROM members
LEFT JOIN takings USING (client_id, reporting_date)
LEFT JOIN labels USING (seg_score_id, cluster_id)
GROUP BY ALL
