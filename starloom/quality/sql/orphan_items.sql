SELECT order_id,
    if(order_id IN (SELECT order_id FROM raw_orders), 'dropped_order', 'no_order') AS reason,
    count(*) AS item_rows, sum(item_value) AS item_value
FROM sold_items ANTI JOIN kept_orders USING (order_id) GROUP BY order_id
