SELECT * EXCLUDE (feed, year_of_sale) FROM order_lines
