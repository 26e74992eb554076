WITH first_segments AS (
    SELECT client_id, arg_min(business_segment_id, reporting_date) AS business_segment_id
    FROM daily_segments
    GROUP BY ALL
),
clients AS (
    SELECT
        client_id,
        (max(month_no) - min(month_no) + 1)::INTEGER AS tenure_months,
        max(month_no) <= (SELECT max(month_no) - 3 FROM dated_revenue) AS has_left
    FROM dated_revenue
    GROUP BY client_id
),
tenures AS (
    SELECT
        business_segment_id,
        tenure_months,
        (sum(count(*)) OVER (PARTITION BY business_segment_id ORDER BY tenure_months DESC))::BIGINT
            AS at_risk,
        count(*) FILTER (has_left) AS departures
    FROM clients
    LEFT JOIN first_segments USING (client_id)
    GROUP BY business_segment_id, tenure_months
)
SELECT
    *,
    product(1 - departures / at_risk) OVER (PARTITION BY business_segment_id ORDER BY tenure_months)
        AS survival
FROM tenures
