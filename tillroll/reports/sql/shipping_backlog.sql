WITH calendar AS (
    SELECT
        feed,
        unnest(generate_series(DATE '2014-01-01', DATE '2018-12-31', INTERVAL 1 DAY))::DATE
            AS report_date
    FROM (SELECT unnest(['central', 'west', 'east', 'south']) AS feed)
),
usable AS (
    SELECT feed, order_date, ship_date
    FROM order_lines
    WHERE order_date IS NOT NULL AND (ship_date IS NULL OR ship_date >= order_date)
)
SELECT
    feed,
    report_date,
    count(*) FILTER (order_date = report_date) AS ordered_lines,
    count(*) FILTER (ship_date = report_date) AS shipped_lines,
    count(*) FILTER (
        order_date <= report_date AND (ship_date IS NULL OR ship_date > report_date)
    ) AS open_lines
FROM calendar
LEFT JOIN usable USING (feed)
GROUP BY feed, report_date
