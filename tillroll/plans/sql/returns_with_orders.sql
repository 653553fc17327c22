SELECT * EXCLUDE (feed, year_of_sale)
FROM order_returns
LEFT JOIN order_lines USING (order_id, product_id)
