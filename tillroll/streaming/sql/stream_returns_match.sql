SELECT order_id, product_id, region, sales, loaded_at, return_reason, received_at
FROM order_lines
JOIN order_returns USING (order_id, product_id)
WHERE received_at BETWEEN loaded_at - INTERVAL 90 DAY AND loaded_at + INTERVAL 90 DAY
