WITH run_members AS (
    SELECT
        seg_score_id, reporting_date, client_id, max(cluster_id) AS cluster,
        dense_rank() OVER (PARTITION BY seg_score_id ORDER BY reporting_date) AS turn
    FROM segmentation_score
    WHERE cluster_id IS NOT NULL
    GROUP BY seg_score_id, reporting_date, client_id
),
value_ranks AS (
    SELECT
        seg_score_id, reporting_date, cluster,
        (rank() OVER by_value + count(*) OVER by_value) / 2 AS own_rank
    FROM run_members
    JOIN (
        SELECT client_id, reporting_date, max(current_clv) AS clv FROM clv_projection GROUP BY ALL
    ) USING (client_id, reporting_date)
    WHERE clv IS NOT NULL
    WINDOW by_value AS (PARTITION BY seg_score_id, reporting_date ORDER BY clv)
),
explained AS (
    SELECT
        seg_score_id, reporting_date,
        var_pop(mean_rank) / nullif(var_pop(own_rank), 0) AS explained_share
    FROM (
        SELECT *, avg(own_rank) OVER (PARTITION BY seg_score_id, reporting_date, cluster) AS mean_rank
        FROM value_ranks
    )
    GROUP BY ALL
),
companions AS (
    SELECT
        a.seg_score_id, a.reporting_date,
        count(*) OVER (PARTITION BY a.seg_score_id, a.turn) - 1 AS anywhere,
        count(*) OVER (PARTITION BY a.seg_score_id, a.turn, a.cluster) - 1 AS today,
        count(*) OVER (PARTITION BY a.seg_score_id, a.turn, b.cluster) - 1 AS earlier,
        count(*) OVER (PARTITION BY a.seg_score_id, a.turn, a.cluster, b.cluster) - 1 AS twice
    FROM run_members AS a
    JOIN run_members AS b
        ON (a.seg_score_id, a.client_id, a.turn) = (b.seg_score_id, b.client_id, b.turn + 1)
),
agreement AS (
    SELECT
        seg_score_id, reporting_date,
        sum(today) * sum(earlier) / nullif(sum(anywhere), 0) AS by_chance,
        (sum(twice) - by_chance) / nullif((sum(today) + sum(earlier)) / 2 - by_chance, 0) AS stability
    FROM companions
    GROUP BY seg_score_id, reporting_date
)
SELECT
    seg_score_id, reporting_date, count(*) AS client_count, count(DISTINCT cluster) AS cluster_count,
    explained_share, stability
FROM run_members
LEFT JOIN explained USING (seg_score_id, reporting_date)
LEFT JOIN agreement USING (seg_score_id, reporting_date)
GROUP BY ALL
