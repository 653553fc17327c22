SELECT * REPLACE (coalesce(discounts, 0) AS discounts) FROM orders_central
