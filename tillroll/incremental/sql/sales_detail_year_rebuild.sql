WITH final_table AS (
    SELECT region, year_of_sale, return_reason, sales
    FROM order_lines
    LEFT JOIN (SELECT * FROM order_returns WHERE received_at < TIMESTAMP '2018-01-01')
        USING (order_id, product_id)
    WHERE loaded_at < TIMESTAMP '2018-01-01'
        AND coalesce(discount, 0) NOT BETWEEN 17 AND 18
        AND year_of_sale IS DISTINCT FROM 2017
    UNION ALL
    SELECT region, year_of_sale, return_reason, sales FROM detail_rows WHERE year_of_sale = 2017
)
SELECT
    region,
    year_of_sale,
    count(*) AS detail_rows,
    count(return_reason) AS returned_rows,
    sum(sales) AS total_sales
FROM final_table
GROUP BY region, year_of_sale
