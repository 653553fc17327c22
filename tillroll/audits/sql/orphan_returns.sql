SELECT
    order_id,
    product_id,
    return_reason,
    received_at,
    CASE
        WHEN order_id IS NULL OR product_id IS NULL THEN 'null_key'
        WHEN EXISTS (
            SELECT 1 FROM order_lines AS l
            WHERE upper(trim(l.order_id, ' ')) = upper(trim(r.order_id, ' '))
                AND upper(trim(l.product_id, ' ')) = upper(trim(r.product_id, ' '))
        ) THEN 'id_spelling'
        WHEN EXISTS (SELECT 1 FROM order_lines AS l WHERE l.order_id = r.order_id)
            THEN 'product_not_in_order'
        ELSE 'unknown_order'
    END AS cause
FROM order_returns AS r
ANTI JOIN order_lines USING (order_id, product_id)
