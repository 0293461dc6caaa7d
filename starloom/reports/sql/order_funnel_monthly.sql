WITH steps AS (
    SELECT year_month,
        CASE WHEN order_approved_at IS NULL THEN 1 WHEN order_delivered_carrier_date IS NULL THEN 2
            WHEN arrived_on IS NULL THEN 3
            WHEN order_id NOT IN (SELECT order_id FROM raw_order_reviews) THEN 4 ELSE 5 END AS step
    FROM dated_orders WHERE bought_on IS NOT NULL
)
SELECT year_month, count(*) AS purchased, count(*) FILTER (step > 1) AS approved,
    count(*) FILTER (step > 2) AS handed_over, count(*) FILTER (step > 3) AS delivered,
    count(*) FILTER (step > 4) AS reviewed
FROM steps GROUP BY ALL
