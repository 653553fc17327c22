WITH months AS (
    SELECT region, year_of_sale, sum(quota) AS quota, unnest(range(1, 13))::INT AS month_of_sale
    FROM quota_cells
    WHERE region IS NOT NULL
    GROUP BY region, year_of_sale
    HAVING sum(quota) > 0
)
SELECT
    region,
    year_of_sale,
    month_of_sale,
    coalesce(sum(sales) FILTER (month(order_date) = month_of_sale), 0) AS month_sales,
    coalesce(sum(sales) FILTER (month(order_date) <= month_of_sale), 0) AS running_sales,
    quota,
    running_sales / quota AS quota_share
FROM months
LEFT JOIN detail_rows USING (region, year_of_sale)
GROUP BY region, year_of_sale, month_of_sale, quota
