WITH measured AS (
    FROM order_stages WHERE delivered AND stage <> 'total' AND hours > 0
), blamed AS (
    SELECT order_id, stage AS blamed_stage, hours - usual AS excess_hours
    FROM measured
    JOIN (SELECT stage, median(hours) AS usual FROM measured WHERE NOT late GROUP BY stage)
        USING (stage)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY excess_hours DESC, stage_no) = 1
)
SELECT order_id, arrived_on - promised_on AS delay_days, blamed_stage, excess_hours
FROM dated_orders LEFT JOIN blamed USING (order_id) WHERE late
