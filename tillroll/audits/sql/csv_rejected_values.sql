WITH cells AS (
    SELECT *, unnest(map_keys(text_of)) AS header_name, unnest(map_values(text_of)) AS written
    FROM csv_records
    WHERE feed IN ('central', 'west', 'south')
)
SELECT
    feed,
    replace(lower(header_name), ' ', '_') AS column_name,
    count(*) AS rejected_values,
    min(path) AS example_path,
    first(written ORDER BY path, written) AS example_value
FROM cells
WHERE written IS NOT NULL
    AND CASE
        WHEN header_name IN ('Order Date', 'Ship Date') THEN date_of[header_name] IS NULL
        WHEN header_name IN ('Sales', 'Profit', 'Discount', 'Discounts')
            THEN number_of[header_name] IS NULL
        WHEN header_name SIMILAR TO 'Quantity|(Order|Ship) (Year|Month|Day)'
            THEN whole_number_of[header_name] IS NULL
    END
GROUP BY feed, header_name
