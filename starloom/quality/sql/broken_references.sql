WITH links (link, children, parents) AS (VALUES
    ('orders_customers', (SELECT list(customer_id) FROM raw_orders),
        (SELECT list(customer_id) FROM raw_customers)),
    ('items_orders', (SELECT list(order_id) FROM raw_order_items),
        (SELECT list(order_id) FROM raw_orders)),
    ('payments_orders', (SELECT list(order_id) FROM raw_order_payments),
        (SELECT list(order_id) FROM raw_orders)),
    ('reviews_orders', (SELECT list(order_id) FROM raw_order_reviews),
        (SELECT list(order_id) FROM raw_orders)),
    ('items_products', (SELECT list(product_id) FROM raw_order_items),
        (SELECT list(product_id) FROM raw_products)),
    ('items_sellers', (SELECT list(seller_id) FROM raw_order_items),
        (SELECT list(seller_id) FROM raw_sellers)),
    ('products_translation', (SELECT list(product_category_name) FROM raw_products),
        (SELECT list(product_category_name) FROM raw_category_translation)),
    ('customers_geolocation', (SELECT list(customer_zip_code_prefix) FROM raw_customers),
        (SELECT list(zip) FROM zip_means)),
    ('sellers_geolocation', (SELECT list(seller_zip_code_prefix) FROM raw_sellers),
        (SELECT list(zip) FROM zip_means))
), unmatched AS (
    FROM (SELECT link, unnest(children) AS key FROM links)
    ANTI JOIN (SELECT link, unnest(parents) AS key FROM links) USING (link, key)
)
SELECT link, coalesce(len(children), 0) AS child_rows,
    coalesce(len(children) - list_count(children), 0) AS null_keys,
    (SELECT count(key) FROM unmatched u WHERE u.link = l.link) AS unmatched_rows,
    (SELECT count(DISTINCT key) FROM unmatched u WHERE u.link = l.link) AS unmatched_keys
FROM links l
