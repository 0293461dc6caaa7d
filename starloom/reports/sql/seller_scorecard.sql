WITH sold AS (
    SELECT *, row_number() OVER (PARTITION BY seller_id, order_id) = 1 AS once
    FROM sold_items JOIN kept_orders USING (order_id) WHERE seller_id IS NOT NULL
)
SELECT seller_id, seller_state, count(*) AS item_rows, sum(item_value) AS revenue,
    count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS missed_deadlines,
    count(*) FILTER (once) AS total_orders,
    count(*) FILTER (once AND delivered) AS delivered_orders,
    count(*) FILTER (once AND late) AS late_orders, avg(mean_score) FILTER (once) AS avg_review
FROM sold GROUP BY ALL
