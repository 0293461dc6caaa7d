SELECT bought_on AS purchase_date, count(DISTINCT o.order_id) AS total_orders,
    count(i.order_id) AS item_rows, sum(price + freight_value) AS gmv
FROM dated_orders o LEFT JOIN raw_order_items i ON i.order_id = o.order_id
WHERE kept AND bought_on IS NOT NULL GROUP BY bought_on
