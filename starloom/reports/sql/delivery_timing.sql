SELECT order_id, if(delivered, arrived_on - bought_on, NULL) AS days_to_deliver_actual,
    promised_on - bought_on AS days_promised,
    if(delivered, arrived_on - promised_on, NULL) AS delay_days, late::BIGINT AS is_late
FROM kept_orders
