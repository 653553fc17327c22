WITH RECURSIVE bounds AS (
    SELECT count(DISTINCT order_id) AS total, greatest(5, (total + 999) // 1000) AS needed
    FROM basket_items
),
occurrences (order_id, ids) AS (
    SELECT order_id, [product_id]
    FROM basket_items
    QUALIFY count(*) OVER (PARTITION BY product_id) >= (SELECT needed FROM bounds)
    UNION ALL
    SELECT order_id, list_append(ids, product_id)
    FROM occurrences
    JOIN basket_items USING (order_id)
    WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= (SELECT needed FROM bounds)
)
SELECT
    array_to_string(ids, ',') AS bundle,
    len(ids)::INT AS products,
    count(*) AS baskets,
    count(*) / (SELECT total FROM bounds) AS support
FROM occurrences
WHERE len(ids) >= 2
GROUP BY ids
