SELECT order_id, max(hours) FILTER (stage_no = 1 AND hours > 0) AS approve_stage_hours,
    max(hours) FILTER (stage_no = 2 AND hours > 0) AS carrier_handoff_stage_hours,
    max(hours) FILTER (stage_no = 3 AND hours > 0) AS shipping_stage_hours,
    max(hours) FILTER (stage_no = 4) AS total_delivery_hours
FROM order_stages WHERE kept GROUP BY order_id
