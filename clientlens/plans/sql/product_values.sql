WITH booked AS (
    SELECT
        product_id,
        (row_number() OVER (ORDER BY product_id))::INTEGER AS indicator_position,
        count(*) AS bookings,
        min(reporting_date) AS first_date,
        max(reporting_date) AS last_date
    FROM client_revenue
    WHERE product_id IS NOT NULL
    GROUP BY product_id
),
listed AS (
    SELECT product_id, count(*) AS entries FROM product_dict GROUP BY product_id
)
SELECT
    product_id,
    indicator_position,
    coalesce(bookings, 0) AS revenue_rows,
    coalesce(entries, 0) AS dictionary_rows,
    first_date,
    last_date
FROM booked
FULL JOIN listed USING (product_id)
