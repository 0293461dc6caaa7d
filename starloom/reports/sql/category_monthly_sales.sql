WITH sales AS (
    SELECT year_month, product_category, count(*) AS item_rows,
        count(DISTINCT order_id) AS total_orders, round(coalesce(sum(item_value), 0), 2) AS revenue
    FROM sold_items JOIN kept_orders USING (order_id) WHERE bought_on IS NOT NULL GROUP BY ALL
)
SELECT *,
    100 * revenue / nullif(round(sum(revenue) OVER (PARTITION BY year_month), 2), 0) AS share_pct,
    1 + (SELECT count(*) FROM sales o WHERE o.year_month = s.year_month AND o.revenue > s.revenue)
        AS revenue_rank
FROM sales s
