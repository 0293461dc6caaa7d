WITH persons AS (
    SELECT customer_unique_id, max(max(bought_on)) OVER () - max(bought_on) AS recency_days,
        count(*) AS frequency, round(coalesce(sum(order_value), 0), 2) AS monetary
    FROM person_orders GROUP BY customer_unique_id
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS m_score
FROM persons
