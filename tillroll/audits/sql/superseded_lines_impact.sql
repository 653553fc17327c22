WITH marked AS (
    SELECT
        *,
        order_id <> '' AND product_id <> ''
            AND loaded_at < max(loaded_at) OVER (PARTITION BY feed, order_id, product_id)
            AS superseded
    FROM order_lines
)
SELECT
    region,
    year_of_sale,
    count(*) AS lines,
    count(*) FILTER (superseded) AS superseded_lines,
    coalesce(sum(sales), 0) AS delivered_sales,
    coalesce(sum(sales) FILTER (superseded), 0) AS superseded_sales
FROM marked
GROUP BY region, year_of_sale
