WITH counted AS (
    SELECT
        *,
        (
            SELECT greatest(count(*) - 1, 0) FROM order_returns AS r
            WHERE r.order_id = l.order_id AND r.product_id = l.product_id
        ) AS extra
    FROM order_lines AS l
    WHERE coalesce(discount, 0) NOT BETWEEN 17 AND 18
)
SELECT
    region,
    year_of_sale,
    count(*) AS lines,
    count(*) FILTER (extra > 0) AS multiplied_lines,
    sum(extra)::BIGINT AS extra_rows,
    coalesce(sum(sales), 0) AS single_sales,
    coalesce(sum(sales * extra), 0) AS extra_sales
FROM counted
GROUP BY region, year_of_sale
