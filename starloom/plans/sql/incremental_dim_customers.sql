WITH named_checkouts AS (
    SELECT customer_id FROM raw_orders SEMI JOIN order_updates USING (order_id)
    UNION
    SELECT customer_id FROM merged_orders SEMI JOIN order_updates USING (order_id)
)
SELECT c.customer_unique_id, count(order_id) AS total_orders, min(bought_on) AS first_order_date,
    max(bought_on) AS last_order_date, sum(order_value) AS lifetime_value,
    (count(order_id) > 1)::BIGINT AS is_repeat_customer, count(n.customer_id) > 0 AS was_affected
FROM raw_customers c
LEFT JOIN current_orders o ON o.customer_id = c.customer_id
LEFT JOIN named_checkouts n ON n.customer_id = c.customer_id
GROUP BY c.customer_unique_id
