WITH RECURSIVE uses AS (
    SELECT geolocation_zip_code_prefix AS zip, geolocation_state AS state,
        geolocation_city AS city, count(*) AS n
    FROM raw_geolocation WHERE zip IS NOT NULL AND state IS NOT NULL AND city <> '' GROUP BY ALL
), spellings AS (
    SELECT state, city, sum(n)::BIGINT AS row_count FROM uses GROUP BY ALL
), links AS (
    SELECT DISTINCT state, a.city AS other, b.city AS next
    FROM uses a JOIN uses b USING (zip, state)
), reach (state, city, other) AS (
    SELECT state, city, city FROM spellings
    UNION SELECT state, city, next FROM reach JOIN links USING (state, other)
)
SELECT s.*, first(o.city ORDER BY o.row_count DESC, o.city) AS main_city, count(*) AS group_size
FROM spellings s
JOIN reach r ON r.state = s.state AND r.city = s.city
JOIN spellings o ON o.state = r.state AND o.city = r.other
GROUP BY ALL
