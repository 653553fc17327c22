WITH totals AS (
    SELECT product_id, sum(sales) AS total_sales, sum(sales::DECIMAL(30, 8)) AS exact_sales
    FROM order_lines
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING round(exact_sales, 2) > 0
),
ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS sales_rank,
        sum(exact_sales) OVER best_first AS running,
        sum(exact_sales) OVER () AS overall
    FROM totals
    WINDOW best_first AS (ORDER BY round(exact_sales, 2) DESC, product_id)
)
SELECT
    product_id,
    total_sales,
    sales_rank,
    running::DOUBLE / overall::DOUBLE AS running_share,
    CASE
        WHEN running - exact_sales < overall * 0.8 THEN 'A'
        WHEN running - exact_sales < overall * 0.95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
