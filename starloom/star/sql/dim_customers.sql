WITH addresses AS (
    SELECT c.*, order_id, order_purchase_timestamp, bought_on, order_value,
        row_number() OVER (
            PARTITION BY c.customer_unique_id
            ORDER BY order_purchase_timestamp DESC NULLS LAST,
                c.customer_zip_code_prefix DESC NULLS LAST, c.customer_city DESC NULLS LAST,
                c.customer_state DESC NULLS LAST) = 1 AS latest
    FROM all_orders o RIGHT JOIN raw_customers c ON c.customer_id = o.customer_id
)
SELECT customer_unique_id,
    coalesce(max(customer_zip_code_prefix) FILTER (latest), max(customer_zip_code_prefix))
        AS customer_zip_code_prefix,
    coalesce(max(customer_city) FILTER (latest), max(customer_city)) AS customer_city,
    coalesce(max(customer_state) FILTER (latest), max(customer_state)) AS customer_state,
    count(order_id) AS total_orders, min(bought_on) AS first_order_date,
    max(bought_on) AS last_order_date, sum(order_value) AS lifetime_value,
    (count(order_id) > 1)::BIGINT AS is_repeat_customer
FROM addresses GROUP BY customer_unique_id
