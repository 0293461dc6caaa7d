WITH sales AS (
    SELECT product_category, product_id, round(coalesce(sum(item_value), 0), 2) AS revenue,
        count(*) AS units, count(DISTINCT order_id) AS order_count,
        count(DISTINCT seller_id) AS seller_count
    FROM sold_items WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT product_category,
    row_number() OVER (PARTITION BY product_category ORDER BY revenue DESC, product_id) AS position,
    * EXCLUDE (product_category)
FROM sales QUALIFY position <= 10
