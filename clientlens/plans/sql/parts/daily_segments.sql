-- The greatest business segment per client and date.
SELECT client_id, reporting_date, max(business_segment_id) AS business_segment_id
FROM client_business_segment
WHERE business_segment_id IS NOT NULL
GROUP BY ALL
