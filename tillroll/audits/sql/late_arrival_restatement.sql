SELECT
    region,
    year_of_sale,
    count(*) FILTER (year(loaded_at) <= year_of_sale) AS closed_lines,
    coalesce(sum(sales) FILTER (year(loaded_at) <= year_of_sale), 0) AS closed_sales,
    count(*) FILTER (year(loaded_at) > year_of_sale) AS late_lines,
    coalesce(sum(sales) FILTER (year(loaded_at) > year_of_sale), 0) AS late_sales,
    max(loaded_at) AS last_loaded_at
FROM order_lines
WHERE order_date IS NOT NULL
GROUP BY region, year_of_sale
