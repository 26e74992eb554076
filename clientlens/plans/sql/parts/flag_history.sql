-- The growth flags of every client and date.
SELECT
    client_id,
    reporting_date,
    total::DOUBLE AS sum_revenue,
    (last3 > previous3)::INTEGER AS flag_3months,
    (last6 > previous6)::INTEGER AS flag_6months,
    (last9 > previous9)::INTEGER AS flag_9months,
    (last12 > previous12)::INTEGER AS flag_12months
FROM span_sums
