WITH demand AS (
    SELECT zip, lat, lng, count(*) AS n
    FROM raw_customers JOIN zip_means ON zip = customer_zip_code_prefix
    WHERE lat + lng IS NOT NULL GROUP BY ALL
), supply AS (
    SELECT zip, lat, lng, count(*) AS n
    FROM raw_sellers JOIN zip_means ON zip = seller_zip_code_prefix
    WHERE lat + lng IS NOT NULL GROUP BY ALL
)
SELECT a.zip AS customer_zip_code_prefix, a.n AS customer_rows,
    best.zip AS seller_zip_code_prefix, round(best.km, 3) AS distance_km, best.n AS seller_count
FROM demand a LEFT JOIN LATERAL (
    SELECT b.zip, b.n, 2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2)) AS km
    FROM supply b ORDER BY round(km, 9), b.zip LIMIT 1
) best ON true
