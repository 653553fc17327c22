WITH timed AS (
    SELECT
        region,
        year_of_sale,
        (ship_date - order_date)::INT AS taken,
        if(taken >= 0, taken, NULL) AS valid
    FROM order_lines
)
SELECT
    region,
    year_of_sale,
    count(*) - count(taken) AS undated_lines,
    count(*) FILTER (taken < 0) AS negative_lines,
    count(valid) AS timed_lines,
    avg(valid) AS mean_days,
    list(valid ORDER BY valid NULLS LAST)[(count(valid) * 50 + 99) // 100] AS median_days,
    list(valid ORDER BY valid NULLS LAST)[(count(valid) * 90 + 99) // 100] AS p90_days,
    max(valid) AS max_days
FROM timed
GROUP BY region, year_of_sale
