SELECT product_id, product_category, product_category_name AS product_category_pt,
    COLUMNS('_(g|cm)$'), volume AS product_volume_cm3
FROM named_products
