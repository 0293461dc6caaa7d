SELECT order_id, if(order_status IS NULL, 'null_status', 'delivered_without_time') AS reason,
    bought_on AS purchase_date, order_value
FROM all_orders WHERE arrived_on IS NULL AND coalesce(order_status, 'delivered') = 'delivered'
