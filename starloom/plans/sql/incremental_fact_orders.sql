SELECT u.order_id,
    CASE WHEN b.kept AND a.kept THEN 'updated' WHEN b.kept THEN 'removed'
        WHEN a.kept THEN 'inserted' ELSE 'absent' END AS action,
    b.year_month AS old_month, a.year_month AS new_month, a.order_status, a.customer_unique_id,
    if(a.order_status = 'delivered',
        timezone('UTC', a.order_delivered_customer_date)::DATE
            - timezone('UTC', a.order_estimated_delivery_date)::DATE,
        NULL) AS delay_days,
    a.order_value AS total_order_value
FROM latest_updates u
LEFT JOIN kept_orders b ON b.order_id = u.order_id
LEFT JOIN (FROM current_orders WHERE kept) a ON a.order_id = u.order_id
