WITH flagged AS (
    SELECT *, [customer_zip_code_prefix, customer_city, customer_state] AS address,
        address IS DISTINCT FROM lag(address)
            OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
            AS moved
    FROM person_orders
), numbered AS (
    SELECT *, count(*) FILTER (moved)
        OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
        AS version_no
    FROM flagged
)
SELECT customer_unique_id, version_no, customer_zip_code_prefix, customer_city, customer_state,
    min(order_purchase_timestamp) AS valid_from,
    lead(min(order_purchase_timestamp)) OVER (PARTITION BY customer_unique_id ORDER BY version_no)
        AS valid_to,
    count(*) AS order_count
FROM numbered GROUP BY 1, 2, 3, 4, 5
