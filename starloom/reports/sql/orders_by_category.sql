SELECT product_category, count(*) AS total_orders, count(*) FILTER (delivered) AS delivered_orders,
    100 * avg((NOT late)::INTEGER) FILTER (delivered) AS on_time_pct,
    avg(mean_score) AS avg_review, sum(order_value) AS orders_value
FROM (SELECT DISTINCT order_id, product_category FROM sold_items) JOIN kept_orders USING (order_id)
GROUP BY ALL
