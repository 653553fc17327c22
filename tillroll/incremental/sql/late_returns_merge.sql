SELECT
    order_id,
    product_id,
    count(received_at) AS return_count,
    if(count(return_reason) > 0, 'Yes', 'No') AS returned,
    first(return_reason ORDER BY received_at DESC, return_reason)
        FILTER (return_reason IS NOT NULL) AS last_reason,
    max(received_at) AS last_received_at
FROM (SELECT DISTINCT order_id, product_id FROM order_lines)
LEFT JOIN order_returns USING (order_id, product_id)
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY order_id, product_id
