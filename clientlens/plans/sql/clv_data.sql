SELECT * REPLACE (clv::DOUBLE AS clv)
FROM value_timeline
