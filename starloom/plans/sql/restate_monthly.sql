WITH sides AS (
    SELECT false AS after, year_month, order_status, customer_unique_id, order_value
    FROM kept_orders
    UNION ALL
    SELECT true, year_month, order_status, customer_unique_id, order_value
    FROM current_orders WHERE kept
)
SELECT year_month, count(*) FILTER (NOT after) AS old_orders, count(*) FILTER (after) AS new_orders,
    count(*) FILTER (NOT after AND order_status = 'canceled') AS old_canceled,
    count(*) FILTER (after AND order_status = 'canceled') AS new_canceled,
    count(DISTINCT customer_unique_id) FILTER (NOT after) AS old_customers,
    count(DISTINCT customer_unique_id) FILTER (after) AS new_customers,
    sum(order_value) FILTER (NOT after) AS old_gmv, sum(order_value) FILTER (after) AS new_gmv
FROM sides WHERE year_month IS NOT NULL GROUP BY year_month
