SELECT
    CASE grouping(region, year_of_sale)
        WHEN 0 THEN 'region_year' WHEN 1 THEN 'region' ELSE 'all' END AS level,
    region,
    year_of_sale,
    sum(profit) AS total_profit,
    sum(sales) AS total_sales,
    sum(quantity)::BIGINT AS total_quantity,
    avg(discount) AS average_discount
FROM detail_rows
GROUP BY ROLLUP (region, year_of_sale)
