WITH cases AS (
    SELECT client_id, reporting_date, max(scores) AS score, max(flag) AS flag
    FROM scored_data
    WHERE sample_id = 1 AND model_id = 2 AND scores BETWEEN 0 AND 1 AND flag IN (0, 1)
    GROUP BY ALL
),
placed AS (
    SELECT
        *,
        1 + 10 * (row_number() OVER (ORDER BY score DESC, client_id, reporting_date) - 1)
            // count(*) OVER () AS decile
    FROM cases
)
SELECT
    decile::INTEGER AS decile,
    count(*) AS case_count,
    sum(flag)::BIGINT AS churner_count,
    min(score)::DOUBLE AS min_score,
    sum(sum(flag)) OVER (ORDER BY decile) / (SELECT nullif(sum(flag), 0) FROM cases)
        AS captured_share,
    avg(flag) / (SELECT nullif(avg(flag), 0) FROM cases) AS lift
FROM placed
GROUP BY decile
