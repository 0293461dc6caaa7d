SELECT customer_zip_code_prefix AS zip_code_prefix, lat, lng, count(*) AS total_orders,
    count(DISTINCT customer_unique_id) AS unique_customers, sum(order_value) AS gmv
FROM kept_orders LEFT JOIN zip_means ON zip = customer_zip_code_prefix
WHERE customer_zip_code_prefix IS NOT NULL GROUP BY ALL
