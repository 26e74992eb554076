WITH crowds AS (
    SELECT
        count(*) OVER (PARTITION BY permanent_address_state_id) AS state,
        count(*) OVER (PARTITION BY permanent_address_state_id, business_segment_id)
            AS state_segment,
        count(*) OVER (
            PARTITION BY permanent_address_state_id, business_segment_id, permanent_address_zip_id
        ) AS state_segment_zip
    FROM valued_clients
    LEFT JOIN daily_segments USING (client_id, reporting_date)
    LEFT JOIN greatest_addresses USING (client_id)
)
SELECT
    known_facts,
    count(*) AS client_count,
    min(crowd) AS smallest_group,
    count(*) FILTER (crowd = 1) AS unique_clients,
    count(*) FILTER (crowd < 5) AS exposed_clients
FROM crowds
UNPIVOT (crowd FOR known_facts IN (state, state_segment, state_segment_zip))
GROUP BY known_facts
