WITH RECURSIVE members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_items
),
links AS (
    SELECT a.product_id AS source, b.product_id AS target
    FROM members AS a
    JOIN members AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY source, target
    HAVING count(*) >= 3 AND count(*) * 20 >= max(greatest(a.baskets, b.baskets))
),
reach (product_id, reached) AS (
    SELECT product_id, product_id FROM members
    UNION
    SELECT product_id, target FROM reach JOIN links ON source = reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY product_id
