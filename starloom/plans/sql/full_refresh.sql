SELECT 'dim_date' AS table_name, count(*) AS row_count, NULL::DOUBLE AS value_total FROM calendar
UNION ALL
SELECT 'dim_customers', count(*), (SELECT sum(order_value) FROM all_orders WHERE has_customer)
FROM (SELECT DISTINCT customer_unique_id FROM raw_customers)
UNION ALL SELECT 'dim_products', count(*), NULL FROM raw_products
UNION ALL SELECT 'dim_sellers', count(*), NULL FROM raw_sellers
UNION ALL SELECT 'dim_geolocation', count(*), NULL FROM zip_means
UNION ALL SELECT 'fact_orders', count(*), sum(order_value) FROM kept_orders
UNION ALL SELECT 'fact_order_items', count(*), sum(price + freight_value) FROM raw_order_items
UNION ALL
SELECT 'agg_order_monthly', count(DISTINCT year_month), sum(order_value)
FROM kept_orders WHERE bought_on IS NOT NULL
