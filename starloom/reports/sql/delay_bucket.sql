SELECT order_id, order_status, delay_bucket FROM bucketed_orders
