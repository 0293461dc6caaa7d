WITH live AS (
    FROM dated_orders WHERE kept AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
)
SELECT date, count(order_id) AS open_orders, count(*) FILTER (promised_on < date) AS overdue_orders
FROM calendar LEFT JOIN live ON bought_on <= date AND coalesce(arrived_on, 'infinity') > date
GROUP BY date
