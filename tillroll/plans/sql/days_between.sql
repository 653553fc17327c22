SELECT order_id, product_id, order_date, ship_date, (ship_date - order_date)::INT AS days_to_ship
FROM order_lines
