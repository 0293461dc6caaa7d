WITH keyed (table_name, key, whole_row) AS (
    SELECT 'raw_orders', [order_id], to_json(t) FROM raw_orders t
    UNION ALL SELECT 'raw_customers', [customer_id], to_json(t) FROM raw_customers t
    UNION ALL SELECT 'raw_order_items', [order_id, order_item_id::TEXT], to_json(t)
        FROM raw_order_items t
    UNION ALL SELECT 'raw_order_payments', [order_id, payment_sequential::TEXT], to_json(t)
        FROM raw_order_payments t
    UNION ALL SELECT 'raw_order_reviews', [review_id], to_json(t) FROM raw_order_reviews t
    UNION ALL SELECT 'raw_products', [product_id], to_json(t) FROM raw_products t
    UNION ALL SELECT 'raw_category_translation', [product_category_name], to_json(t)
        FROM raw_category_translation t
    UNION ALL SELECT 'raw_sellers', [seller_id], to_json(t) FROM raw_sellers t
    UNION ALL SELECT 'raw_geolocation', [geolocation_zip_code_prefix], to_json(t)
        FROM raw_geolocation t
), per_key AS (
    SELECT table_name, key, count(*) AS n, count(DISTINCT whole_row) AS forms
    FROM keyed GROUP BY ALL
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS distinct_keys,
    count(*) FILTER (n > 1) AS repeated_keys, count(*) FILTER (forms > 1) AS conflicting_keys,
    coalesce(max(n), 0) AS max_rows_per_key
FROM information_schema.tables LEFT JOIN per_key USING (table_name)
WHERE starts_with(table_name, 'raw_') GROUP BY ALL
