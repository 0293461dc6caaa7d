WITH placed AS (
    SELECT customer_id, order_value,
        coalesce(order_status, '') NOT IN ('canceled', 'unavailable') AS realised
    FROM all_orders
)
SELECT customer_unique_id, count(realised) AS total_orders,
    count(*) FILTER (realised) AS realised_orders, sum(order_value) AS lifetime_value,
    sum(order_value) FILTER (realised) AS realised_value
FROM raw_customers LEFT JOIN placed USING (customer_id) GROUP BY ALL
