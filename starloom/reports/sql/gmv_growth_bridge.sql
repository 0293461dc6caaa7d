WITH sides AS (
    SELECT m.month_start, customer_unique_id,
        bool_or(o.month_start = m.month_start) AS buys_now,
        bool_or(o.month_start < m.month_start) AS bought_before,
        sum(order_value) FILTER (o.month_start = m.month_start) AS spent,
        sum(order_value) FILTER (o.month_start < m.month_start) AS spent_before
    FROM (SELECT DISTINCT month_start FROM kept_orders) m
    JOIN kept_orders o ON date_diff('month', o.month_start, m.month_start) IN (0, 1)
    GROUP BY 1, 2
)
SELECT month_start,
    CASE WHEN customer_unique_id IS NULL THEN 'unidentified'
        WHEN buys_now AND bought_before THEN 'retained'
        WHEN bought_before THEN 'lapsed'
        WHEN month_start = first_month THEN 'new' ELSE 'returning' END AS segment,
    count(customer_unique_id) AS customers, round(coalesce(sum(spent), 0), 2) AS gmv,
    round(coalesce(sum(spent_before), 0), 2) AS prev_gmv, round(gmv - prev_gmv, 2) AS gmv_change
FROM sides
LEFT JOIN (SELECT customer_unique_id, min(month_start) AS first_month FROM kept_orders GROUP BY 1)
    USING (customer_unique_id)
GROUP BY 1, 2
