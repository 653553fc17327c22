WITH delivered AS (
    SELECT 'central' AS feed, count(*) AS rows_in, count(*) - count(order_id) AS dropped_null_id
    FROM orders_central
    UNION ALL SELECT 'west', count(*), 0 FROM orders_west
    UNION ALL SELECT 'east', count(*), 0 FROM orders_east
    UNION ALL SELECT 'south', count(*), 0 FROM orders_south
),
filtered AS (
    SELECT feed, count(*) AS lines, count(*) FILTER (discount BETWEEN 17 AND 18) AS dropped
    FROM order_lines
    GROUP BY feed
),
published AS (
    SELECT feed, count(*) AS published_rows FROM detail_rows GROUP BY feed
),
unplanned AS (
    SELECT feed, count(*) AS unplanned_rows
    FROM detail_rows
    ANTI JOIN quota_cells USING (region, year_of_sale)
    GROUP BY feed
)
SELECT
    delivered.*,
    coalesce(dropped, 0) AS dropped_discount,
    coalesce(published_rows - (lines - dropped), 0) AS added_by_returns,
    coalesce(published_rows, 0) AS detail_rows,
    coalesce(unplanned_rows, 0) AS rows_without_quota
FROM delivered
LEFT JOIN filtered USING (feed)
LEFT JOIN published USING (feed)
LEFT JOIN unplanned USING (feed)
