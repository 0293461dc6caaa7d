WITH scored AS (
    SELECT order_id, sum(review_score) AS points, count(review_score) AS scores
    FROM raw_order_reviews GROUP BY ALL
)
SELECT ['year,state,status', 'year,state', 'year,status', 'year', 'state,status', 'state', 'status',
        'all'][1 + grouping(year(bought_on), customer_state, order_status)] AS grouped_by,
    year(bought_on) AS purchase_year, customer_state, order_status, count(*) AS total_orders,
    count(DISTINCT customer_unique_id) AS unique_customers, sum(order_value) AS gmv,
    100 * avg((NOT late)::INTEGER) FILTER (delivered) AS on_time_pct,
    sum(points) / nullif(sum(scores), 0) AS weighted_review
FROM kept_orders LEFT JOIN scored USING (order_id)
GROUP BY CUBE (year(bought_on), customer_state, order_status) HAVING count(*) > 0
