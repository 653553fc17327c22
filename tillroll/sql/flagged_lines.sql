-- Every line once, with whether it has a return that gives a reason.
SELECT
    *,
    EXISTS (
        SELECT 1 FROM order_returns AS r
        WHERE r.order_id = l.order_id AND r.product_id = l.product_id
            AND r.return_reason IS NOT NULL
    ) AS returned
FROM order_lines AS l
