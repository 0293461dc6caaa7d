SELECT year_month, stage, count(*) AS order_count, avg(hours) AS mean_hours,
    quantile_cont(hours, 0.5) AS p50_hours, quantile_cont(hours, 0.9) AS p90_hours,
    quantile_cont(hours, 0.99) AS p99_hours
FROM order_stages WHERE delivered AND bought_on IS NOT NULL AND (hours > 0 OR stage = 'total')
GROUP BY ALL
