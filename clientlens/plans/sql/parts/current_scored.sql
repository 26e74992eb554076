-- All rows in sample 1 of the clients that it holds on its latest date.
SELECT *
FROM scored_data
WHERE sample_id = 1 AND client_id IN (
    SELECT client_id
    FROM scored_data
    WHERE sample_id = 1
        AND reporting_date = (SELECT max(reporting_date) FROM scored_data WHERE sample_id = 1)
)
