SELECT * RENAME (product AS product_name, discounts AS discount) FROM orders_central
