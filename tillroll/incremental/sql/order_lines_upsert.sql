SELECT DISTINCT * EXCLUDE (year_of_sale)
FROM order_lines
WHERE order_id <> '' AND product_id <> ''
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY feed, order_id, product_id)
