SELECT CASE WHEN kept IS NULL THEN 'no_order' WHEN NOT kept THEN 'dropped_order'
        WHEN bought_on IS NULL THEN 'no_purchase_time' ELSE 'in_monthly_gmv' END AS fate,
    coalesce(has_customer, false) AS in_lifetime_value, count(*) AS item_rows,
    count(DISTINCT order_id) AS order_count, count(*) - count(item_value) AS unvalued_rows,
    sum(item_value) AS item_value
FROM sold_items LEFT JOIN all_orders USING (order_id) GROUP BY 1, 2
