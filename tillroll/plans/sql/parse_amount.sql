SELECT
    order_id,
    product_id,
    sales,
    try_cast(regexp_replace(sales, '[^0-9.]', '', 'g') AS DOUBLE) AS amount
FROM orders_central
