SELECT o.order_id, customer_unique_id, customer_state, customer_city, order_status,
    order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
    order_delivered_customer_date, promised_on AS order_estimated_delivery_date,
    bought_on AS purchase_date,
    if(delivered, arrived_on - bought_on, NULL) AS days_to_deliver_actual,
    promised_on - bought_on AS days_promised,
    if(delivered, arrived_on - promised_on, NULL) AS delay_days, late::BIGINT AS is_late,
    delay_bucket, stages.*, mean_score AS avg_review_score,
    (SELECT nullif(count(*), 0) FROM raw_order_reviews r WHERE r.order_id = o.order_id)
        AS review_count,
    payments.*, items.*, order_value AS total_order_value
FROM bucketed_orders o,
LATERAL (
    SELECT max(hours) FILTER (stage_no = 1 AND hours > 0),
        max(hours) FILTER (stage_no = 2 AND hours > 0),
        max(hours) FILTER (stage_no = 3 AND hours > 0), max(hours) FILTER (stage_no = 4)
    FROM order_stages s WHERE s.order_id = o.order_id
) stages (approve_stage_hours, carrier_handoff_stage_hours, shipping_stage_hours,
    total_delivery_hours),
LATERAL (
    SELECT sum(payment_value), nullif(count(*), 0), max(payment_installments),
        string_agg(DISTINCT payment_type, ',' ORDER BY payment_type)
    FROM raw_order_payments p WHERE p.order_id = o.order_id
) payments (total_payment_value, payment_count, max_installments, payment_types)
LEFT JOIN LATERAL (
    SELECT count(*), count(DISTINCT product_id), count(DISTINCT seller_id), sum(price),
        sum(freight_value)
    FROM raw_order_items i WHERE i.order_id = o.order_id GROUP BY i.order_id
) items (item_count, unique_product_count, unique_seller_count, total_items_price, total_freight)
    ON true
