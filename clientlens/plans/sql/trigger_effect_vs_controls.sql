WITH client_months AS (
    SELECT
        client_id,
        this.month_no,
        coalesce(sum(other.total) FILTER (this.month_no - other.month_no BETWEEN 1 AND 3), 0)
            AS earlier,
        coalesce(sum(other.total) FILTER (other.month_no - this.month_no BETWEEN 1 AND 3), 0)
            - earlier AS change,
        sign(earlier) * length(bin(abs(earlier * 100)::BIGINT)) AS size
    FROM monthly_totals AS this
    JOIN monthly_totals AS other USING (client_id)
    WHERE this.month_no <= (SELECT max(month_no) - 3 FROM monthly_totals)
    GROUP BY client_id, this.month_no
),
fired AS (
    SELECT DISTINCT
        client_id, trigger_type, year(trigger_day) * 12 + month(trigger_day) - 1 AS month_no
    FROM dated_triggers
    WHERE trigger_type IS NOT NULL
),
controls AS (
    SELECT month_no, size, avg(change) AS usual
    FROM client_months
    ANTI JOIN fired USING (client_id, month_no)
    GROUP BY ALL
)
SELECT
    trigger_type,
    count(*) AS case_count,
    count(usual) AS matched_cases,
    avg(change) FILTER (usual IS NOT NULL) AS avg_change,
    avg(usual) AS control_change,
    avg_change - control_change AS effect
FROM client_months
JOIN fired USING (client_id, month_no)
LEFT JOIN controls USING (month_no, size)
GROUP BY trigger_type
