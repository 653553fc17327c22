WITH RECURSIVE passes (product_id, price, sales, outlier, last_pass) AS (
    SELECT product_id, sales / quantity, sales, false, false
    FROM order_lines
    WHERE product_id IS NOT NULL AND sales > 0 AND quantity > 0
    UNION ALL
    SELECT *, NOT bool_or(too_far) OVER (PARTITION BY product_id)
    FROM (
        SELECT
            product_id,
            price,
            sales,
            abs(price - avg(price) OVER same_product)
                > 4 * stddev_pop(price) OVER same_product + 0.01 AS too_far
        FROM passes
        WHERE NOT outlier AND NOT last_pass
        WINDOW same_product AS (PARTITION BY product_id)
    )
)
SELECT
    product_id,
    count(*) FILTER (last_pass) AS kept_lines,
    count(*) FILTER (outlier) AS outlier_lines,
    avg(price) FILTER (last_pass) AS typical_price,
    coalesce(sum(sales) FILTER (outlier), 0) AS outlier_sales
FROM passes
GROUP BY product_id
