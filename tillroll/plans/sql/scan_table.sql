SELECT * FROM orders_central
