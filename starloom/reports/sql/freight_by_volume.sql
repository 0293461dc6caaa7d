SELECT product_category, count(*) AS item_rows, avg(volume) AS avg_volume_cm3,
    avg(freight_value) AS avg_freight,
    if(count(DISTINCT volume) > 1, covar_pop(freight_value, volume) / var_pop(volume), NULL)
        AS slope,
    avg_freight - slope * avg_volume_cm3 AS intercept,
    if(slope IS NOT NULL AND count(DISTINCT freight_value) > 1, corr(freight_value, volume), NULL)
        AS correlation
FROM sold_items WHERE volume IS NOT NULL AND freight_value IS NOT NULL GROUP BY product_category
