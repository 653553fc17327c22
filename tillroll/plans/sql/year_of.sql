SELECT order_id, product_id, order_date, year_of_sale FROM order_lines
