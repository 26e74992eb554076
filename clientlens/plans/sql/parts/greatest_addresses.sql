-- Each client's greatest state and, separately, greatest ZIP.
SELECT
    client_id,
    max(permanent_address_state_id) AS permanent_address_state_id,
    max(permanent_address_zip_id) AS permanent_address_zip_id
FROM client_master
GROUP BY ALL
