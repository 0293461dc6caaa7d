WITH places AS (
    SELECT geolocation_zip_code_prefix AS zip, geolocation_city AS city,
        geolocation_state AS state, count(*) AS n
    FROM raw_geolocation GROUP BY ALL
), picked AS (
    SELECT zip,
        first(city ORDER BY n DESC, city DESC) FILTER (city IS NOT NULL) AS main_city,
        first(state ORDER BY n DESC, city DESC NULLS LAST, state DESC) FILTER (state IS NOT NULL)
            AS main_state
    FROM places GROUP BY zip
)
SELECT m.zip AS zip_code_prefix, lat, lng, main_city AS city, main_state AS state
FROM zip_means m JOIN picked p ON p.zip IS NOT DISTINCT FROM m.zip
