SELECT * REPLACE (try_cast(sales AS DOUBLE) AS sales, discounts::VARCHAR AS discounts)
FROM orders_central
