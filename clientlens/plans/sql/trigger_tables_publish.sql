WITH cells AS (
    SELECT 'TriggerData' AS target, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM trigger_data)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'Trigger_Details', column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM trigger_details)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'TriggerData' AS target, column_name, column_type FROM (DESCRIBE trigger_data)
    UNION ALL
    SELECT 'Trigger_Details', column_name, column_type FROM (DESCRIBE trigger_details)
)
SELECT
    target,
    column_name,
    count(cells.target) AS row_count,
    count(cells.target) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    (max(length(cell)) FILTER (column_type = 'VARCHAR'))::INTEGER AS max_length
FROM declared
LEFT JOIN cells USING (target, column_name)
GROUP BY ALL
