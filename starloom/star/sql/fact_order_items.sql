SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
    item_value AS total_item_value, product_category, seller_state, seller_city
FROM sold_items
