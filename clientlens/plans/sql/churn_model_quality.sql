-- The AUC by the rank-sum formula, tied scores sharing their mean rank.
WITH ranked AS (
    SELECT
        *,
        rank() OVER by_score + count(*) OVER by_score AS twice_rank
    FROM scored_data
    WHERE scores BETWEEN 0 AND 1 AND flag IN (0, 1)
    WINDOW by_score AS (PARTITION BY sample_id, model_id ORDER BY scores)
)
SELECT
    sample_id,
    model_id,
    count(*) AS case_count,
    sum(flag)::BIGINT AS churner_count,
    (sum(twice_rank * flag) - sum(flag) * (sum(flag) + 1))
        / nullif(2 * sum(flag) * sum(1 - flag), 0) AS auc,
    avg((scores - flag)::DOUBLE ** 2) AS brier,
    sum(scores)::DOUBLE / count(*) AS mean_score
FROM ranked
GROUP BY sample_id, model_id
