SELECT date, count(*) FILTER (bought_on = date) AS total_orders,
    round(coalesce(sum(order_value) FILTER (bought_on = date), 0), 2) AS gmv,
    round(coalesce(sum(order_value) FILTER (bought_on > date - 7), 0), 2) AS gmv_7d,
    round(coalesce(sum(order_value) FILTER (year(bought_on) = year(date)), 0), 2) AS gmv_ytd,
    count(DISTINCT customer_unique_id) FILTER (bought_on > date - 28) AS customers_28d
FROM calendar LEFT JOIN (FROM kept_orders WHERE year(bought_on) >= 2016) ON bought_on <= date
GROUP BY date
