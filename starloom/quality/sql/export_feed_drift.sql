WITH counted AS (
    FROM order_updates WHERE changed_at <= TIMESTAMPTZ '2018-09-01 20:00:00+00'
), latest AS (
    FROM counted
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
), compared AS (
    SELECT order_id, update_id, is_deleted, o.order_id IS NOT NULL AS is_exported,
        o.order_purchase_timestamp BETWEEN (SELECT min(changed_at) FROM counted)
            AND TIMESTAMPTZ '2018-09-01 20:00:00+00' AS was_due,
        concat_ws(',',
            if(o.customer_id IS DISTINCT FROM u.customer_id, 'customer_id', NULL),
            if(o.order_approved_at IS DISTINCT FROM u.order_approved_at, 'order_approved_at', NULL),
            if(o.order_delivered_carrier_date IS DISTINCT FROM u.order_delivered_carrier_date,
                'order_delivered_carrier_date', NULL),
            if(o.order_delivered_customer_date IS DISTINCT FROM u.order_delivered_customer_date,
                'order_delivered_customer_date', NULL),
            if(o.order_estimated_delivery_date IS DISTINCT FROM u.order_estimated_delivery_date,
                'order_estimated_delivery_date', NULL),
            if(o.order_purchase_timestamp IS DISTINCT FROM u.order_purchase_timestamp,
                'order_purchase_timestamp', NULL),
            if(o.order_status IS DISTINCT FROM u.order_status, 'order_status', NULL)
        ) AS differences
    FROM raw_orders o FULL JOIN latest u USING (order_id)
)
SELECT order_id,
    CASE WHEN update_id IS NULL AND was_due THEN 'missing_in_feed'
        WHEN is_deleted AND is_exported THEN 'deleted_in_feed'
        WHEN NOT is_deleted AND NOT is_exported THEN 'missing_in_export'
        WHEN NOT is_deleted AND differences <> '' THEN 'differs' END AS finding,
    update_id AS last_update_id, if(finding = 'differs', differences, NULL) AS differing_columns
FROM compared WHERE finding IS NOT NULL
