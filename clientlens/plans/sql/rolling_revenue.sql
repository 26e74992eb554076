SELECT
    client_id,
    reporting_date,
    total::DOUBLE AS sum_revenue,
    last3::DOUBLE AS sum_last3months,
    previous3::DOUBLE AS sum_previous3months,
    last6::DOUBLE AS sum_last6months,
    previous6::DOUBLE AS sum_previous6months,
    last9::DOUBLE AS sum_last9months,
    previous9::DOUBLE AS sum_previous9months,
    last12::DOUBLE AS sum_last12months,
    previous12::DOUBLE AS sum_previous12months
FROM span_sums
