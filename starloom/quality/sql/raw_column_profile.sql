WITH documents (table_name, document) AS (
    SELECT 'raw_orders', to_json(t) FROM raw_orders t
    UNION ALL SELECT 'raw_customers', to_json(t) FROM raw_customers t
    UNION ALL SELECT 'raw_order_items', to_json(t) FROM raw_order_items t
    UNION ALL SELECT 'raw_order_payments', to_json(t) FROM raw_order_payments t
    UNION ALL SELECT 'raw_order_reviews', to_json(t) FROM raw_order_reviews t
    UNION ALL SELECT 'raw_products', to_json(t) FROM raw_products t
    UNION ALL SELECT 'raw_category_translation', to_json(t) FROM raw_category_translation t
    UNION ALL SELECT 'raw_sellers', to_json(t) FROM raw_sellers t
    UNION ALL SELECT 'raw_geolocation', to_json(t) FROM raw_geolocation t
), cells AS (
    SELECT table_name, column_name, document, document ->> column_name AS text,
        if(data_type = 'DOUBLE' AND text = '-0.0', '0.0', text) AS cell
    FROM information_schema.columns LEFT JOIN documents USING (table_name)
    WHERE starts_with(table_name, 'raw_')
), counted AS (
    SELECT table_name, column_name, cell, count(document) AS n FROM cells GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
    sum(if(cell IS NULL, n, 0))::BIGINT AS null_count,
    sum(if(regexp_full_match(cell, '[ \t\r\n]*'), n, 0))::BIGINT AS blank_count,
    count(cell) AS distinct_count, max(if(cell IS NULL, 0, n)) AS top_count
FROM counted GROUP BY ALL
