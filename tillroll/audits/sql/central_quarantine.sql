WITH checked AS (
    SELECT
        order_id,
        product_id,
        loaded_at,
        sales AS raw_sales,
        unnest([
            CASE WHEN order_id IS NULL THEN 'null_order_id' END,
            CASE WHEN order_year NOT BETWEEN 1 AND 9999
                OR try(make_date(order_year, order_month, order_day)) IS NULL
                THEN 'bad_order_date' END,
            CASE WHEN coalesce(ship_year, ship_month, ship_day) IS NOT NULL
                AND (ship_year NOT BETWEEN 1 AND 9999
                    OR try(make_date(ship_year, ship_month, ship_day)) IS NULL)
                THEN 'bad_ship_date' END,
            CASE WHEN NOT regexp_full_match(
                regexp_replace(sales, '[^0-9.]', '', 'g'), '\d+\.?\d*|\.\d+'
            ) THEN 'bad_sales' END
        ]) AS problem
    FROM orders_central
)
SELECT * FROM checked WHERE problem IS NOT NULL
