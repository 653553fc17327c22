SELECT
    region,
    year_of_sale,
    sum(profit) AS total_profit,
    sum(sales) AS total_sales,
    sum(quantity)::BIGINT AS total_quantity,
    avg(discount) AS average_discount
FROM detail_rows
GROUP BY region, year_of_sale
