SELECT * REPLACE (coalesce(region, 'Central') AS region) FROM orders_central
