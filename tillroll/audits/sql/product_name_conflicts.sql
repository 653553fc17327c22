WITH spellings AS (
    SELECT product_id, product_name, count(*) AS uses
    FROM order_lines
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL
    GROUP BY product_id, product_name
)
SELECT
    product_id,
    count(*) AS names,
    sum(uses)::BIGINT AS lines,
    first(product_name ORDER BY uses DESC, product_name) AS usual_name,
    (sum(uses) - max(uses))::BIGINT AS other_lines
FROM spellings
GROUP BY product_id
HAVING count(*) >= 2
