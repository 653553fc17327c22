-- The lines of all four feeds.
SELECT *, year(order_date)::INT AS year_of_sale
FROM (
    SELECT 'central' AS feed, * FROM central_lines
    UNION ALL BY NAME SELECT 'west' AS feed, * FROM orders_west
    UNION ALL BY NAME SELECT 'east' AS feed, * FROM orders_east
    UNION ALL BY NAME SELECT 'south' AS feed, * FROM orders_south
)
