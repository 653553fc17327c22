SELECT
    region,
    year_of_sale,
    nullif(lower(trim(return_reason, ' ')), '') AS reason,
    count(*) AS return_count,
    sum(sales) AS returned_sales,
    count(*) / sum(count(*)) OVER (PARTITION BY region, year_of_sale) AS share
FROM order_lines
JOIN order_returns USING (order_id, product_id)
GROUP BY region, year_of_sale, reason
