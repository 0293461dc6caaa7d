WITH dated_orders AS (
    SELECT *,
        timezone('UTC', order_purchase_timestamp)::DATE AS bought_on,
        timezone('UTC', order_delivered_customer_date)::DATE AS arrived_on,
        timezone('UTC', order_estimated_delivery_date)::DATE AS promised_on,
        date_trunc('month', bought_on)::DATE AS month_start,
        strftime(bought_on, '%Y-%m') AS year_month,
        arrived_on IS NOT NULL OR coalesce(order_status <> 'delivered', false) AS kept,
        arrived_on IS NOT NULL AND coalesce(order_status = 'delivered', false) AS delivered,
        delivered AND coalesce(arrived_on > promised_on, false) AS late
    FROM raw_orders
),
all_orders AS (
    SELECT o.*, c.* EXCLUDE (customer_id), c.customer_id IS NOT NULL AS has_customer,
        (SELECT sum(price + freight_value) FROM raw_order_items i WHERE i.order_id = o.order_id)
            AS order_value,
        (SELECT avg(review_score) FROM raw_order_reviews r WHERE r.order_id = o.order_id)
            AS mean_score
    FROM dated_orders o LEFT JOIN raw_customers c ON c.customer_id = o.customer_id
),
kept_orders AS (
    FROM all_orders WHERE kept
),
delay_buckets (label, greatest_delay) AS (
    VALUES ('1_early_7plus_days', -7), ('2_early_1to6_days', -1), ('3_on_time', 0),
        ('4_slightly_late_1to3_days', 3), ('5_late_4to14_days', 14)
),
bucketed_orders AS (
    SELECT *, if(delivered OR order_status IS NULL,
        (SELECT coalesce(min(label), '6_very_late_15plus_days') FROM delay_buckets
         WHERE arrived_on - promised_on <= greatest_delay),
        'not_delivered') AS delay_bucket
    FROM kept_orders
),
person_orders AS (
    FROM all_orders WHERE bought_on IS NOT NULL AND customer_unique_id IS NOT NULL
),
order_stages AS (
    SELECT o.*, s.*, trunc((epoch_us(closed) - epoch_us(opened)) / 3600e6)::BIGINT AS hours
    FROM dated_orders o, LATERAL (VALUES
        (1, 'approve', order_purchase_timestamp, order_approved_at),
        (2, 'carrier_handoff', order_approved_at, order_delivered_carrier_date),
        (3, 'shipping', order_delivered_carrier_date, order_delivered_customer_date),
        (4, 'total', order_purchase_timestamp, order_delivered_customer_date)
    ) s (stage_no, stage, opened, closed)
),
named_products AS (
    SELECT *, product_length_cm * product_height_cm * product_width_cm AS volume,
        coalesce(
            (SELECT min(product_category_name_english) FROM raw_category_translation t
             WHERE t.product_category_name = p.product_category_name),
            product_category_name, 'unknown') AS product_category
    FROM raw_products p
),
sold_items AS (
    SELECT i.*, price + freight_value AS item_value, volume,
        coalesce(product_category, 'unknown') AS product_category, s.* EXCLUDE (seller_id)
    FROM raw_order_items i
    LEFT JOIN named_products p ON p.product_id = i.product_id
    LEFT JOIN raw_sellers s ON s.seller_id = i.seller_id
),
zip_means AS (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat,
        avg(geolocation_lng) AS lng
    FROM raw_geolocation GROUP BY zip
),
calendar AS (
    SELECT DATE '2016-01-01' + range::INTEGER AS date FROM range(1096)
),
distinct_updates AS (
    SELECT DISTINCT *, if(is_deleted, 'deleted', order_status) AS status FROM order_updates
),
latest_updates AS (
    FROM distinct_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
),
merged_orders AS (
    FROM raw_orders ANTI JOIN latest_updates USING (order_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id, changed_at, received_at, is_deleted, status),
        update_id AS last_update_id
    FROM latest_updates WHERE NOT is_deleted
),
current_orders AS (
    SELECT o.*, customer_unique_id,
        timezone('UTC', order_purchase_timestamp)::DATE AS bought_on,
        strftime(bought_on, '%Y-%m') AS year_month,
        order_delivered_customer_date IS NOT NULL
            OR coalesce(order_status <> 'delivered', false) AS kept,
        (SELECT sum(price + freight_value) FROM raw_order_items i WHERE i.order_id = o.order_id)
            AS order_value
    FROM merged_orders o LEFT JOIN raw_customers USING (customer_id)
)
