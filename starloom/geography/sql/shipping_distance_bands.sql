WITH shipments AS (
    SELECT *, 2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2)) AS km
    FROM sold_items JOIN all_orders USING (order_id)
    LEFT JOIN zip_means a ON a.zip = seller_zip_code_prefix
    LEFT JOIN zip_means b ON b.zip = customer_zip_code_prefix
    WHERE delivered
)
SELECT floor(km / 250)::BIGINT * 250 AS band_start_km, count(*) AS item_rows, avg(km) AS avg_km,
    avg(freight_value) AS avg_freight, avg(arrived_on - bought_on) AS avg_days_to_deliver,
    count(*) FILTER (late) AS late_rows
FROM shipments GROUP BY 1
