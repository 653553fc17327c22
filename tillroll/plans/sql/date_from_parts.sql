SELECT
    order_id,
    product_id,
    order_year,
    order_month,
    order_day,
    CASE WHEN order_year BETWEEN 1 AND 9999
        THEN try(make_date(order_year, order_month, order_day)) END AS order_date,
    ship_year,
    ship_month,
    ship_day,
    CASE WHEN ship_year BETWEEN 1 AND 9999
        THEN try(make_date(ship_year, ship_month, ship_day)) END AS ship_date
FROM orders_central
