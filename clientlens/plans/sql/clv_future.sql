SELECT *
FROM clv_data
WHERE reporting_date >= (SELECT split_date FROM clv_dates)
