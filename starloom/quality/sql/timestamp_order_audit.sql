SELECT year_month, stage, count(*) FILTER (hours IS NULL) AS missing,
    count(*) FILTER (closed < opened) AS reversed,
    count(*) FILTER (closed >= opened AND hours = 0) AS under_one_hour,
    count(*) FILTER (hours > 0) AS measured
FROM order_stages WHERE kept AND stage <> 'total' GROUP BY ALL
