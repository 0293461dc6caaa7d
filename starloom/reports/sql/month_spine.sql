WITH months AS (
    SELECT date AS month_start, strftime(date, '%Y-%m') AS year_month,
        day(last_day(date)) AS days_in_month, count(order_id) AS total_orders,
        count(order_id) > 0 AS has_orders, sum(order_value) AS gmv
    FROM calendar LEFT JOIN kept_orders o ON o.month_start = date WHERE day(date) = 1 GROUP BY date
)
SELECT *, NOT has_orders
    AND EXISTS (FROM months o WHERE o.has_orders AND o.month_start < m.month_start)
    AND EXISTS (FROM months o WHERE o.has_orders AND o.month_start > m.month_start) AS is_gap
FROM months m
