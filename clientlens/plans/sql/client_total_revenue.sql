SELECT client_id, reporting_date, total::DOUBLE AS revenue
FROM daily_totals
