SELECT
    region,
    sum(profit) AS total_profit,
    sum(sales) AS total_sales,
    sum(quantity)::BIGINT AS total_quantity,
    if(grouping(region) = 0, 'region', 'state') AS level,
    state
FROM order_lines
GROUP BY GROUPING SETS (region, state)
