SELECT time_zero, split_date
FROM clv_dates
