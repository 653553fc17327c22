SELECT
    order_id,
    product_id,
    unnest(['sales', 'profit', 'discount']) AS measure,
    unnest([sales, profit, discount]) AS amount
FROM order_lines
