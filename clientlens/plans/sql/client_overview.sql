WITH valued AS (
    SELECT client_id, reporting_date, max(current_clv) AS clv
    FROM clv_projection
    WHERE current_clv IS NOT NULL
    GROUP BY ALL
)
SELECT
    f.client_id,
    f.sum_revenue,
    f.flag_12months,
    s.score::DOUBLE AS churn_score,
    v.clv::DOUBLE AS clv,
    b.business_segment_id,
    (
        SELECT count(DISTINCT trigger_id)
        FROM dated_triggers AS t
        WHERE t.client_id = f.client_id AND f.reporting_date - t.trigger_day BETWEEN 0 AND 89
    ) AS recent_triggers
FROM growth_flags_latest AS f
ASOF LEFT JOIN daily_scores AS s
    ON s.client_id = f.client_id AND s.reporting_date <= f.reporting_date
ASOF LEFT JOIN valued AS v
    ON v.client_id = f.client_id AND v.reporting_date <= f.reporting_date
ASOF LEFT JOIN daily_segments AS b
    ON b.client_id = f.client_id AND b.reporting_date <= f.reporting_date
