SELECT
    order_id,
    product_id,
    return_reason,
    received_at,
    released_at,
    if(released_at IS NULL, 'waiting', 'released') AS status,
    (coalesce(released_at::DATE, (SELECT max(arrival_date) FROM feed_arrivals))
        - received_at::DATE)::INT AS days_waited
FROM order_returns
LEFT JOIN (SELECT order_id, product_id, min(loaded_at) AS released_at FROM order_lines GROUP BY ALL)
    USING (order_id, product_id)
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND coalesce(released_at > received_at, true)
