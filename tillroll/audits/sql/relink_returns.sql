WITH purchases AS (
    SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id <> '' AND product_id <> ''
),
unmatched AS (
    SELECT order_id, product_id, received_at
    FROM order_returns ANTI JOIN purchases USING (order_id, product_id)
    WHERE order_id <> '' AND product_id <> ''
),
-- levenshtein counts bytes, so each character of a pair of ids is first given a byte of its own.
compared AS (
    SELECT
        r.*,
        p.order_id AS their_order,
        p.product_id AS their_product,
        [upper(trim(x, ' ')) FOR x IN [r.order_id, p.order_id, r.product_id, p.product_id]] AS ids,
        array_to_string(regexp_extract_all(array_to_string(ids, ''), '[^\x00-\x7F]'), '') AS wide,
        [translate(id, wide, 'abcdefghijklmnopqrstuvwxyz') FOR id IN ids] AS plain,
        levenshtein(plain[1], plain[2]) + levenshtein(plain[3], plain[4]) AS distance
    FROM (SELECT DISTINCT order_id, product_id FROM unmatched) AS r
    JOIN purchases AS p
        ON upper(trim(r.order_id, ' ')) = upper(trim(p.order_id, ' '))
        OR upper(trim(r.product_id, ' ')) = upper(trim(p.product_id, ' '))
    QUALIFY (ids[1] = ids[2])
        = bool_or(ids[1] = ids[2]) OVER (PARTITION BY r.order_id, r.product_id)
),
nearest AS (
    SELECT
        order_id, product_id, distance,
        count(*) AS found, min(their_order) AS their_order, min(their_product) AS their_product
    FROM compared
    WHERE distance <= 1
    GROUP BY order_id, product_id, distance
    QUALIFY distance = min(distance) OVER (PARTITION BY order_id, product_id)
)
SELECT
    order_id,
    product_id,
    received_at,
    if(found = 1, 'proposed', if(found > 1, 'ambiguous', 'no_match')) AS status,
    coalesce(found, 0) AS candidates,
    distance::INT AS distance,
    if(found = 1, their_order, NULL) AS matched_order_id,
    if(found = 1, their_product, NULL) AS matched_product_id
FROM unmatched LEFT JOIN nearest USING (order_id, product_id)
