SELECT
    region,
    year_of_sale,
    sum(profit) AS total_profit,
    sum(sales) AS total_sales,
    sum(quantity)::BIGINT AS total_quantity
FROM order_lines
GROUP BY region, year_of_sale
