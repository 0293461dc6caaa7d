SELECT order_id, customer_unique_id, row_number() OVER w AS order_no,
    lag(order_id) OVER w AS previous_order_id,
    bought_on - lag(bought_on) OVER w AS days_since_previous,
    round(coalesce(sum(order_value) OVER w, 0), 2) AS value_to_date
FROM person_orders
WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
