WITH complete AS (
    SELECT
        client_id,
        reporting_date,
        permanent_address_state_id AS state,
        permanent_address_zip_id AS zip
    FROM client_master
    WHERE permanent_address_state_id IS NOT NULL AND permanent_address_zip_id IS NOT NULL
),
latest AS (
    SELECT client_id, state AS latest_state_id, zip AS latest_zip_id
    FROM complete
    QUALIFY row_number() OVER (
        PARTITION BY client_id ORDER BY reporting_date DESC NULLS LAST, state DESC, zip DESC
    ) = 1
)
SELECT
    a.*,
    latest_state_id,
    latest_zip_id,
    EXISTS (
        SELECT 1
        FROM complete AS c
        WHERE c.client_id = a.client_id
            AND c.state = a.permanent_address_state_id
            AND c.zip = a.permanent_address_zip_id
    ) AS ever_recorded
FROM greatest_addresses AS a
LEFT JOIN latest USING (client_id)
