SELECT order_id, update_id AS last_update_id, changed_at AS last_changed_at, is_deleted,
    order_status, order_delivered_customer_date, update_count, first_changed_at
FROM latest_updates JOIN (
    SELECT order_id, count(*) AS update_count, min(changed_at) AS first_changed_at
    FROM distinct_updates GROUP BY order_id
) USING (order_id)
