WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, product_category AS category FROM sold_items
), total AS (
    SELECT count(DISTINCT order_id) AS baskets FROM contents
), found (order_id, names) AS (
    SELECT DISTINCT order_id, []::TEXT[] FROM contents
    UNION ALL
    SELECT order_id, list_append(names, category) AS grown
    FROM found JOIN contents USING (order_id) WHERE coalesce(category > names[-1], true)
    QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(3, (FROM total) / 1000)
)
SELECT array_to_string(names, '|') AS categories, len(names) AS set_size, count(*) AS order_count,
    count(*) / (FROM total) AS support
FROM found WHERE len(names) > 0 GROUP BY names
