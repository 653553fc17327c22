SELECT
    order_id,
    count(*) AS lines,
    count(DISTINCT product_id) AS products,
    min(order_date) AS first_order_date,
    max(ship_date) AS last_ship_date,
    round(sum(sales), 6) AS total_sales,
    sum(quantity)::BIGINT AS total_quantity,
    CASE count(*) FILTER (returned)
        WHEN count(*) THEN 'full' WHEN 0 THEN 'none' ELSE 'partial' END AS return_status
FROM flagged_lines
WHERE order_id <> ''
GROUP BY order_id
