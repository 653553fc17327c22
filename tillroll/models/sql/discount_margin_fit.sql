SELECT
    product_id,
    count(*) AS lines,
    regr_intercept(profit / sales, coalesce(discount, 0)) AS intercept,
    regr_slope(profit / sales, coalesce(discount, 0)) AS slope,
    CASE WHEN slope < -0.000001 THEN -intercept / slope END AS break_even_discount
FROM order_lines
WHERE product_id IS NOT NULL AND profit IS NOT NULL AND sales > 0 AND quantity > 0
GROUP BY product_id
HAVING count(*) >= 20 AND count(DISTINCT coalesce(discount, 0)) >= 2
