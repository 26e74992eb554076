WITH daily AS (
    SELECT sample_id, model_id, client_id, reporting_date, max(scores) AS score
    FROM scored_data
    WHERE scores BETWEEN 0 AND 1
    GROUP BY ALL
)
SELECT
    sample_id,
    model_id,
    client_id,
    reporting_date,
    score::DOUBLE AS churn_score,
    lag(reporting_date) OVER history AS previous_date,
    (score - lag(score) OVER history)::DOUBLE AS score_change
FROM daily
WINDOW history AS (PARTITION BY sample_id, model_id, client_id ORDER BY reporting_date)
QUALIFY lead(reporting_date) OVER history IS NULL
