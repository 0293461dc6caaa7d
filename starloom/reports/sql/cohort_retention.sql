WITH cohorts AS (
    SELECT customer_unique_id, min(month_start) AS cohort_month,
        count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM person_orders GROUP BY customer_unique_id
)
SELECT cohort_month, date_diff('month', cohort_month, month_start) AS months_since,
    count(DISTINCT customer_unique_id) AS active_customers, cohort_size,
    100 * active_customers / cohort_size AS retention_pct, sum(order_value) AS gmv
FROM person_orders JOIN cohorts USING (customer_unique_id) GROUP BY 1, 2, 4
