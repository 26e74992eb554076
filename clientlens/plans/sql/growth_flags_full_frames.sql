SELECT
    client_id,
    reporting_date,
    total::DOUBLE AS sum_revenue,
    CASE WHEN place >= 6 THEN (last3 > previous3)::INTEGER END AS flag_3months,
    CASE WHEN place >= 12 THEN (last6 > previous6)::INTEGER END AS flag_6months,
    CASE WHEN place >= 18 THEN (last9 > previous9)::INTEGER END AS flag_9months,
    CASE WHEN place >= 24 THEN (last12 > previous12)::INTEGER END AS flag_12months
FROM span_sums
