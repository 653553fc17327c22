SELECT * FROM orders_west
UNION ALL
SELECT * FROM orders_south
