WITH listed AS (
    SELECT *, (SELECT list(product_category_name_english) FROM raw_category_translation t
        WHERE t.product_category_name = p.product_category_name) AS names
    FROM raw_products p
)
SELECT product_category_name,
    CASE WHEN product_category_name IS NULL THEN 'no_category' WHEN names IS NULL THEN 'not_listed'
        WHEN list_unique(names) = 0 THEN 'no_english_name' ELSE 'several_names' END AS problem,
    count(DISTINCT product_id) AS product_count, count(order_id) AS item_rows,
    sum(item_value) AS item_value
FROM listed LEFT JOIN sold_items USING (product_id)
WHERE list_unique(names) IS DISTINCT FROM 1 GROUP BY 1, 2
