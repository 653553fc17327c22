WITH purchases AS (
    SELECT
        date_trunc('month', min(order_date))::DATE AS cohort_month,
        min(received_at) FILTER (return_reason IS NOT NULL) AS returned_at,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_purchases
    FROM order_lines
    LEFT JOIN order_returns USING (order_id, product_id)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY order_id, product_id
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, returned_at::DATE)::INT AS lag_months,
    count(*) AS returned_purchases,
    cohort_purchases,
    sum(count(*)) OVER (PARTITION BY cohort_month ORDER BY lag_months) / cohort_purchases
        AS running_rate
FROM purchases
WHERE returned_at IS NOT NULL
GROUP BY cohort_month, lag_months, cohort_purchases
