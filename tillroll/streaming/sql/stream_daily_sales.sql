SELECT
    region,
    order_date,
    count(*) AS lines,
    count(*) FILTER (loaded_at::DATE - order_date > 30) AS late_lines,
    sum(sales) AS total_sales,
    sum(quantity)::BIGINT AS total_quantity
FROM order_lines
GROUP BY region, order_date
