WITH entries AS (
    SELECT region, year_of_sale, sales FROM detail_rows
    UNION ALL BY NAME
    SELECT * FROM quota_cells
),
totals AS (
    SELECT region, year_of_sale, coalesce(sum(sales), 0) AS total_sales, sum(quota) AS quota
    FROM entries
    WHERE region IS NOT NULL AND year_of_sale BETWEEN 2015 AND 2018
    GROUP BY region, year_of_sale
)
SELECT
    *,
    total_sales - quota AS variance,
    total_sales / nullif(quota, 0) AS attainment,
    CASE
        WHEN quota IS NULL THEN 'no_quota'
        WHEN round(total_sales - quota, 6) < 0 THEN 'missed'
        ELSE 'met'
    END AS status
FROM totals
