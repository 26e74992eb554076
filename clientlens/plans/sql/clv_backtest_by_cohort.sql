WITH valued AS (
    SELECT client_id, reporting_date, max(micro_segment_id) AS clv_cohort, max(current_clv) AS clv
    FROM clv_projection
    WHERE reporting_date = (
        SELECT max(reporting_date)
        FROM clv_projection
        WHERE type_of_observation = 'Historical' AND 12 <= date_diff(
            'month', reporting_date, (SELECT max(reporting_date) FROM dated_revenue)
        )
    )
    GROUP BY ALL
),
outcomes AS (
    SELECT
        v.*,
        coalesce(sum(r.revenue), 0) * 0.3 AS profit,
        count(*) FILTER (date_diff('month', v.reporting_date, r.reporting_date) = 12) > 0 AS stayed
    FROM valued AS v
    LEFT JOIN dated_revenue AS r
        ON r.client_id = v.client_id
        AND date_diff('month', v.reporting_date, r.reporting_date) BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT
    clv_cohort,
    reporting_date AS valued_on,
    count(*) AS client_count,
    sum(clv)::DOUBLE / count(clv) AS avg_clv,
    sum(profit)::DOUBLE / count(*) AS avg_realized_profit,
    count(*) FILTER (stayed) / count(*) AS retention
FROM outcomes
GROUP BY ALL
