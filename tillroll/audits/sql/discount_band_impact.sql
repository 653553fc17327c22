SELECT
    region,
    year_of_sale,
    count(*) AS lines,
    count(*) FILTER (discount BETWEEN 17 AND 18) AS excluded_lines,
    excluded_lines / lines AS excluded_share,
    coalesce(sum(sales) FILTER (discount BETWEEN 17 AND 18), 0) AS excluded_sales,
    coalesce(sum(profit) FILTER (discount BETWEEN 17 AND 18), 0) AS excluded_profit
FROM order_lines
GROUP BY region, year_of_sale
