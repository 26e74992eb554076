SELECT DISTINCT client_id, business_segment_id
FROM client_business_segment
WHERE reporting_date = (SELECT time_zero FROM clv_dates)
