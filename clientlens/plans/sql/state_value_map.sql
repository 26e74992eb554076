SELECT
    permanent_address_state_id,
    count(*) AS client_count,
    sum(clv)::DOUBLE AS total_clv,
    median(clv::DECIMAL(20, 3))::DOUBLE AS median_clv
FROM valued_clients
LEFT JOIN greatest_addresses USING (client_id)
GROUP BY ALL
