SELECT year_month, month_start, count(*) AS total_orders,
    count(*) FILTER (delivered) AS delivered_orders,
    count(*) FILTER (order_status = 'canceled') AS canceled_orders,
    sum(order_value) AS gmv, avg(order_value) AS avg_order_value,
    (20000 * count(*) FILTER (delivered AND NOT late) + delivered_orders)
        // nullif(2 * delivered_orders, 0) / 100 AS on_time_pct,
    avg(mean_score) AS avg_review, count(DISTINCT customer_unique_id) AS unique_customers
FROM kept_orders WHERE bought_on IS NOT NULL GROUP BY 1, 2
