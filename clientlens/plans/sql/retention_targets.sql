WITH valued AS (
    SELECT client_id, reporting_date, max(current_clv) AS clv
    FROM clv_projection
    WHERE reporting_date = (SELECT max(reporting_date) FROM scored_data WHERE sample_id = 1)
    GROUP BY ALL
),
losses AS (
    SELECT *, clv::DECIMAL(30, 2) * score::DECIMAL(7, 6) AS loss
    FROM valued
    JOIN daily_scores USING (client_id, reporting_date)
    LEFT JOIN daily_segments USING (client_id, reporting_date)
)
SELECT
    business_segment_id,
    (row_number() OVER (PARTITION BY business_segment_id ORDER BY loss DESC, client_id))::INTEGER
        AS priority,
    client_id,
    score::DOUBLE AS churn_score,
    clv::DOUBLE AS clv,
    loss::DOUBLE AS expected_loss
FROM losses
WHERE loss > 0
QUALIFY priority <= 100
