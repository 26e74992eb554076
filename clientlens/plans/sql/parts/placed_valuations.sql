-- Each valuation with the date whose segments apply to it.
SELECT
    client_id,
    reporting_date,
    micro_segment_id AS clv_cohort,
    current_clv AS clv,
    CASE
        WHEN reporting_date < (SELECT split_date FROM clv_dates) THEN reporting_date
        ELSE (SELECT time_zero FROM clv_dates)
    END AS recorded_on
FROM clv_projection
WHERE (SELECT split_date FROM clv_dates) IS NOT NULL
