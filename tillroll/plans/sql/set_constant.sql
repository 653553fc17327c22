SELECT * REPLACE ('Central' AS region) FROM orders_central
