WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip, geolocation_lat AS y, geolocation_lng AS x
    FROM raw_geolocation WHERE zip IS NOT NULL AND abs(y) <= 90 AND abs(x) <= 180
), measured AS (
    SELECT *, 2 * 6371 * asin(least(1, sqrt(sin(radians(y - lat) / 2) ** 2
        + cos(radians(y)) * cos(radians(lat)) * sin(radians(x - lng) / 2) ** 2))) AS km
    FROM (
        SELECT *, false AS is_mean FROM points
        UNION ALL SELECT zip, avg(y), avg(x), true FROM points GROUP BY zip
    )
    JOIN (SELECT zip, median(y) AS lat, median(x) AS lng FROM points GROUP BY zip) USING (zip)
)
SELECT zip AS zip_code_prefix, count(*) - 1 AS point_count, lat, lng,
    count(*) FILTER (km > 50 AND NOT is_mean) AS stray_points,
    round(max(km) FILTER (is_mean), 3) AS mean_shift_km
FROM measured GROUP BY ALL
