WITH sold AS (
    SELECT *, row_number() OVER (PARTITION BY seller_state, order_id) = 1 AS once
    FROM sold_items JOIN kept_orders USING (order_id)
)
SELECT seller_state, customer_state, count(*) AS item_rows, sum(freight_value) AS total_freight,
    count(*) FILTER (once) AS total_orders,
    count(*) FILTER (once AND delivered) AS delivered_orders,
    count(*) FILTER (once AND late) AS late_orders,
    avg(arrived_on - bought_on) FILTER (once AND delivered) AS avg_days_to_deliver
FROM sold GROUP BY ALL
