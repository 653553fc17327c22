SELECT DISTINCT * EXCLUDE (loaded_at, year_of_sale) FROM order_lines
