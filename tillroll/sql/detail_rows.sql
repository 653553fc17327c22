-- The published lines, each once per return and at least once.
SELECT * REPLACE (coalesce(discount, 0) AS discount)
FROM order_lines
LEFT JOIN order_returns USING (order_id, product_id)
WHERE coalesce(discount, 0) NOT BETWEEN 17 AND 18
