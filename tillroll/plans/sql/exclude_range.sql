SELECT * EXCLUDE (feed, year_of_sale) REPLACE (coalesce(discount, 0) AS discount)
FROM order_lines
WHERE coalesce(discount, 0) NOT BETWEEN 17 AND 18
