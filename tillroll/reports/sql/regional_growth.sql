WITH monthly AS (
    SELECT region, date_trunc('month', order_date)::DATE AS month_start, sum(sales) AS total_sales
    FROM detail_rows
    WHERE region IS NOT NULL AND order_date IS NOT NULL
    GROUP BY region, month_start
)
SELECT
    monthly.*,
    earlier.total_sales AS prior_sales,
    CASE WHEN round(prior_sales, 6) > 0 THEN monthly.total_sales / prior_sales END AS growth_factor
FROM monthly
LEFT JOIN monthly AS earlier
    ON earlier.region = monthly.region
    AND earlier.month_start = monthly.month_start - INTERVAL 12 MONTH
