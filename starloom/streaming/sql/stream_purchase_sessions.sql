WITH moments AS (
    SELECT customer_unique_id, order_purchase_timestamp AS moment, count(*) AS orders
    FROM person_orders GROUP BY ALL
), openings AS (
    SELECT customer_unique_id, moment AS session_start FROM moments
    QUALIFY coalesce(
        moment > lag(moment) OVER (PARTITION BY customer_unique_id ORDER BY moment)
            + INTERVAL 30 MINUTE,
        true)
)
SELECT m.customer_unique_id, session_start, max(moment) AS session_end,
    sum(orders)::BIGINT AS order_count
FROM moments m ASOF JOIN openings s
    ON m.customer_unique_id = s.customer_unique_id AND moment >= session_start
GROUP BY ALL
