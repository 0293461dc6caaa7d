WITH contents AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT order_id, product_id FROM raw_order_items WHERE product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
    a.n AS orders_a, b.n AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.n * b.n) AS lift
FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) > 1
