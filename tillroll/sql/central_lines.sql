-- Central's table, cleaned by the catalog job's rules.
SELECT
    order_id,
    product_id,
    product AS product_name,
    'Central' AS region,
    CASE state WHEN 'California' THEN 'CA' WHEN 'New York' THEN 'NY' ELSE state END AS state,
    CASE WHEN order_year BETWEEN 1 AND 9999
        THEN try(make_date(order_year, order_month, order_day)) END AS order_date,
    CASE WHEN ship_year BETWEEN 1 AND 9999
        THEN try(make_date(ship_year, ship_month, ship_day)) END AS ship_date,
    try_cast(regexp_replace(sales, '[^0-9.]', '', 'g') AS DOUBLE) AS sales,
    quantity,
    profit,
    discounts AS discount,
    loaded_at
FROM orders_central
WHERE order_id IS NOT NULL
