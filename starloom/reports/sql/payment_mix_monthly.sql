WITH paid AS (
    SELECT order_id, year_month, count(payment_sequential) AS n, sum(payment_value) AS amount,
        max(payment_installments) AS installments,
        list_aggregate(list_sort(list_distinct(list(payment_type))), 'string_agg', ',')
            AS payment_types
    FROM kept_orders LEFT JOIN raw_order_payments USING (order_id)
    WHERE bought_on IS NOT NULL GROUP BY ALL
)
SELECT year_month, payment_types, count(*) AS total_orders,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY year_month) AS order_share_pct,
    sum(n)::BIGINT AS payment_rows, sum(amount) AS paid_value,
    avg(installments) AS avg_max_installments
FROM paid GROUP BY 1, 2
