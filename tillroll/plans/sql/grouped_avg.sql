SELECT region, year_of_sale, avg(coalesce(discount, 0)) AS average_discount
FROM order_lines
GROUP BY region, year_of_sale
