WITH rates AS (
    SELECT
        product_id,
        count(*) AS lines,
        count(*) FILTER (returned) AS returned_lines,
        returned_lines / lines AS return_rate
    FROM flagged_lines
    WHERE product_id IS NOT NULL
    GROUP BY product_id
),
reasons AS (
    SELECT product_id, lower(trim(return_reason, ' ')) AS top_reason
    FROM order_returns
    SEMI JOIN order_lines USING (order_id, product_id)
    WHERE top_reason <> ''
    GROUP BY product_id, top_reason
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, top_reason) = 1
)
SELECT * FROM rates LEFT JOIN reasons USING (product_id)
