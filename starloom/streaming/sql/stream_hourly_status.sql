SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start, status,
    count(*) AS update_count,
    count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_updates,
    max(epoch_us(received_at) - epoch_us(changed_at)) // 1000000 AS max_lag_seconds
FROM distinct_updates GROUP BY ALL
