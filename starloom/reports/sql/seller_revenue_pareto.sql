WITH sellers AS (
    SELECT seller_id, coalesce(sum(item_value), 0)::DECIMAL(18, 2) AS amount
    FROM sold_items WHERE seller_id IS NOT NULL GROUP BY ALL
)
SELECT seller_id, amount::DOUBLE AS revenue, row_number() OVER w AS position,
    (sum(amount) OVER w)::DOUBLE AS cumulative_revenue,
    100 * cumulative_revenue / nullif(sum(amount) OVER (), 0) AS cumulative_pct
FROM sellers WINDOW w AS (ORDER BY amount DESC, seller_id)
