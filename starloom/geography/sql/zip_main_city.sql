WITH cities AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix,
        trim(regexp_replace(lower(strip_accents(geolocation_city)), '[ \t\r\n]+', ' ', 'g'), ' ')
            AS name,
        count(*) AS n
    FROM raw_geolocation WHERE zip_code_prefix IS NOT NULL AND name <> '' GROUP BY ALL
)
SELECT zip_code_prefix, first(name ORDER BY n DESC, name) AS city, max(n) AS city_rows,
    sum(n)::BIGINT AS named_rows, count(*) AS city_count
FROM cities GROUP BY ALL
