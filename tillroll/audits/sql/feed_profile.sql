WITH cells AS (
    SELECT 'orders_central' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM orders_central)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders_west', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM orders_west)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders_east', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM orders_east)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders_south', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM orders_south)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_returns', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_returns)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
listed AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN (
        'orders_central', 'orders_west', 'orders_east', 'orders_south', 'order_returns'
    )
)
SELECT
    table_name,
    column_name,
    count(cells.column_name) AS total_rows,
    count(cells.column_name) - count(value) AS null_values,
    count(DISTINCT if(NOT is_text AND value = '-0.0', '0.0', value)) AS distinct_values,
    if(is_text, count(*) FILTER (trim(value, ' ') = ''), NULL) AS blank_values,
    if(is_text, max(length(value)), NULL)::INT AS max_length
FROM listed
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
