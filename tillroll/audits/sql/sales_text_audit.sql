WITH readings AS (
    SELECT
        sales,
        try_cast(regexp_replace(sales, '[^0-9.]', '', 'g') AS DOUBLE) AS stripped,
        CASE WHEN regexp_full_match(sales, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(sales AS DOUBLE) END AS plain
    FROM orders_central
)
SELECT
    CASE
        WHEN sales IS NULL THEN 'missing'
        WHEN stripped IS NULL AND plain IS NULL THEN 'unreadable'
        WHEN plain IS NULL THEN 'stripped_only'
        WHEN stripped = plain THEN 'same'
        ELSE 'changed'
    END AS outcome,
    count(*) AS lines,
    sum(stripped) AS stripped_total,
    sum(plain) AS plain_total
FROM readings
GROUP BY outcome
