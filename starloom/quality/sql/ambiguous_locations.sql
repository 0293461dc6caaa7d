WITH places (source, location_key, city, state) AS (
    SELECT 'customer', customer_unique_id, customer_city, customer_state FROM raw_customers
    UNION ALL
    SELECT 'geolocation', geolocation_zip_code_prefix, geolocation_city, geolocation_state
    FROM raw_geolocation
)
SELECT source, location_key, count(*) AS row_count, count(DISTINCT city) AS city_count,
    count(DISTINCT state) AS state_count
FROM places WHERE location_key IS NOT NULL GROUP BY ALL HAVING city_count > 1 OR state_count > 1
