SELECT
    region,
    year_of_sale,
    row_number() OVER (
        PARTITION BY region, year_of_sale
        ORDER BY round(sum(sales::DECIMAL(38, 8)), 2) DESC, product_id
    )::INT AS sales_rank,
    product_id,
    sum(sales) AS total_sales,
    count(*) AS lines
FROM order_lines
WHERE region IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL AND sales IS NOT NULL
GROUP BY region, year_of_sale, product_id
QUALIFY sales_rank <= 10
