WITH months AS (
    SELECT customer_state, month_start, count(*) AS total_orders, sum(order_value) AS gmv
    FROM kept_orders WHERE bought_on IS NOT NULL GROUP BY ALL
)
SELECT m.*, p.month_start AS prev_month_start,
    CASE WHEN p.month_start IS NULL THEN 'no_prior_month'
        WHEN last_day(p.month_start) + 1 < m.month_start THEN 'gap_in_months'
        WHEN least(m.total_orders, p.total_orders) < 100 THEN 'below_100_order_floor'
        ELSE 'calculated' END AS growth_status,
    if(growth_status = 'calculated', round(100 * (m.gmv - p.gmv) / nullif(p.gmv, 0), 2), NULL)
        AS gmv_mom_growth_pct,
    if(growth_status = 'calculated',
        round(10000 * (m.total_orders - p.total_orders) / p.total_orders) / 100, NULL)
        AS orders_mom_growth_pct
FROM months m ASOF LEFT JOIN months p
    ON m.customer_state IS NOT DISTINCT FROM p.customer_state AND m.month_start > p.month_start
