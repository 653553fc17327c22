SELECT * EXCLUDE (feed, year_of_sale)
FROM order_lines
LEFT JOIN order_returns USING (order_id, product_id)
