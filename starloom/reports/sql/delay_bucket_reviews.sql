SELECT delay_bucket, count(DISTINCT order_id) AS total_orders,
    100 * total_orders / (SELECT count(*) FROM kept_orders) AS order_share_pct,
    count(review_score) AS scored_reviews, avg(review_score) AS weighted_review,
    100 * avg((review_score <= 2)::INTEGER) AS low_score_pct
FROM bucketed_orders LEFT JOIN raw_order_reviews USING (order_id) GROUP BY delay_bucket
