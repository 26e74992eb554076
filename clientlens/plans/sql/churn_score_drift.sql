WITH bands AS (
    SELECT
        sample_id,
        model_id,
        reporting_date,
        band,
        count(*) AS score_count,
        sum(scores)::DOUBLE / count(*) AS mean_score,
        (count(*) FILTER (least(floor(scores * 10), 9) = band) + 1) / (count(*) + 10) AS share
    FROM (SELECT *, unnest(range(10)) AS band FROM scored_data WHERE scores BETWEEN 0 AND 1)
    GROUP BY sample_id, model_id, reporting_date, band
),
compared AS (
    SELECT
        *,
        first(share) OVER (PARTITION BY sample_id, model_id, band ORDER BY reporting_date)
            AS baseline
    FROM bands
)
SELECT
    sample_id,
    model_id,
    reporting_date,
    score_count,
    mean_score,
    sum((share - baseline) * ln(share / baseline) ORDER BY band) AS stability_index
FROM compared
GROUP BY ALL
