WITH amounts AS (
    SELECT order_id, order_value::DECIMAL(18, 2) AS due,
        (SELECT sum(payment_value) FROM raw_order_payments p WHERE p.order_id = o.order_id)
            ::DECIMAL(18, 2) AS paid
    FROM kept_orders o
)
SELECT order_id,
    CASE WHEN paid > due THEN 'overpaid' WHEN paid < due THEN 'underpaid'
        WHEN paid IS NULL THEN 'no_payment' ELSE 'no_items' END AS finding,
    due::DOUBLE AS order_value, paid::DOUBLE AS paid_value, (paid - due)::DOUBLE AS difference
FROM amounts WHERE paid IS DISTINCT FROM due
