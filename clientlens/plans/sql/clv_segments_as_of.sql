WITH wanted AS (
    SELECT DISTINCT
        client_id,
        reporting_date,
        least(reporting_date, (SELECT time_zero FROM clv_dates)) AS cutoff
    FROM clv_projection
),
clusters AS (
    SELECT client_id, reporting_date, max(cluster_id) AS cluster_id
    FROM segmentation_score
    WHERE seg_score_id = 1 AND cluster_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    w.client_id,
    w.reporting_date,
    b.business_segment_id,
    b.reporting_date AS business_as_of,
    c.cluster_id AS behavioral_segment,
    c.reporting_date AS behavioral_as_of
FROM wanted AS w
ASOF LEFT JOIN daily_segments AS b ON b.client_id = w.client_id AND b.reporting_date <= w.cutoff
ASOF LEFT JOIN clusters AS c ON c.client_id = w.client_id AND c.reporting_date <= w.cutoff
