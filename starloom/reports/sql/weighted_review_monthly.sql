WITH by_review AS (
    SELECT year_month, count(review_score) AS scored_reviews, avg(review_score) AS weighted_review
    FROM kept_orders LEFT JOIN raw_order_reviews USING (order_id) GROUP BY ALL
)
SELECT year_month, count(mean_score) AS reviewed_orders, scored_reviews, weighted_review,
    avg(mean_score) AS order_mean_review
FROM kept_orders JOIN by_review USING (year_month) GROUP BY ALL
