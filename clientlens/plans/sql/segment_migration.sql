WITH aged AS (
    SELECT
        *,
        date_diff('month', reporting_date, max(reporting_date) OVER (PARTITION BY seg_score_id))
            AS age
    FROM segmentation_score
    WHERE cluster_id IS NOT NULL
),
clients AS (
    SELECT
        seg_score_id,
        max(cluster_id) FILTER (age = 12) AS cluster_from,
        max(cluster_id) FILTER (age = 0) AS cluster_to
    FROM aged
    WHERE age IN (0, 12)
    GROUP BY seg_score_id, client_id
)
SELECT
    seg_score_id,
    cluster_from,
    cluster_to,
    count(*) AS client_count,
    count(*) / sum(count(*)) OVER (PARTITION BY seg_score_id, cluster_from) AS share
FROM clients
GROUP BY seg_score_id, cluster_from, cluster_to
