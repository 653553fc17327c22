SELECT
    region,
    year_of_sale,
    count(*) AS lines,
    count(*) FILTER (returned) AS returned_lines,
    coalesce(sum(sales), 0) AS gross_sales,
    coalesce(sum(sales) FILTER (returned), 0) AS returned_sales,
    coalesce(sum(sales) FILTER (NOT returned), 0) AS net_sales,
    coalesce(sum(profit) FILTER (NOT returned), 0) AS net_profit
FROM flagged_lines
GROUP BY region, year_of_sale
