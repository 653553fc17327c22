SELECT
    region,
    (floor(coalesce(discount, 0) / 5) * 5)::BIGINT AS discount_from,
    count(*) AS lines,
    count(*) FILTER (profit < 0) AS loss_lines,
    count(*) FILTER (returned) AS returned_lines,
    sum(sales) AS total_sales,
    sum(profit) AS total_profit,
    CASE WHEN round(total_sales, 6) > 0 THEN total_profit / total_sales END AS margin
FROM flagged_lines
GROUP BY region, discount_from
