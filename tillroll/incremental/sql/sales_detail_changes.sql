WITH old_rows AS (
    SELECT *
    FROM order_lines
    LEFT JOIN (FROM order_returns WHERE received_at < '2018-01-01') USING (order_id, product_id)
    WHERE loaded_at < '2018-01-01' AND coalesce(discount, 0) NOT BETWEEN 17 AND 18
)
SELECT
    order_id, product_id, region, order_date, ship_date, sales, quantity, profit, loaded_at,
    return_reason, received_at,
    if(sum(step) > 0, 'insert', 'delete') AS change_type,
    abs(sum(step))::BIGINT AS copies
FROM (SELECT *, 1 AS step FROM detail_rows UNION ALL BY NAME SELECT *, -1 AS step FROM old_rows)
GROUP BY ALL
HAVING sum(step) <> 0
