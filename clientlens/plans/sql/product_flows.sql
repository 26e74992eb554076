WITH held AS (
    SELECT DISTINCT client_id, product_id, month_no FROM dated_revenue WHERE product_id IS NOT NULL
),
calendar AS (
    SELECT
        product_id,
        unnest(range(min(month_no), (SELECT max(month_no) + 1 FROM held))) AS month_no
    FROM held
    GROUP BY product_id
),
moves AS (
    SELECT product_id, month_no, this.client_id AS holder, previous.client_id AS former
    FROM held AS this
    FULL JOIN (SELECT * REPLACE (month_no + 1 AS month_no) FROM held) AS previous
        USING (client_id, product_id, month_no)
)
SELECT
    last_day(make_date(month_no // 12, month_no % 12 + 1, 1)) AS reporting_month,
    product_id,
    count(holder) AS holders,
    count(holder) FILTER (former IS NULL) AS gained,
    count(former) FILTER (holder IS NULL) AS lost,
    lost / nullif(count(former), 0) AS attrition
FROM calendar
LEFT JOIN moves USING (product_id, month_no)
GROUP BY product_id, month_no
