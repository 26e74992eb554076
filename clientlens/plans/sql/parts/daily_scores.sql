-- The greatest usable score of sample 1 and model 2 per client and date.
SELECT client_id, reporting_date, max(scores) AS score
FROM scored_data
WHERE sample_id = 1 AND model_id = 2 AND scores BETWEEN 0 AND 1
GROUP BY ALL
