SELECT order_id, order_status,
    timezone('UTC', order_estimated_delivery_date)::DATE AS estimate_date,
    (SELECT timezone('UTC', max(changed_at))::DATE FROM order_updates) - estimate_date
        AS days_overdue
FROM latest_updates
WHERE NOT is_deleted AND order_delivered_customer_date IS NULL AND days_overdue > 0
    AND coalesce(order_status NOT IN ('delivered', 'canceled', 'unavailable'), true)
