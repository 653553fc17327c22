SELECT
    region,
    sum(sales) FILTER (year_of_sale = 2014) AS y2014,
    sum(sales) FILTER (year_of_sale = 2015) AS y2015,
    sum(sales) FILTER (year_of_sale = 2016) AS y2016,
    sum(sales) FILTER (year_of_sale = 2017) AS y2017,
    sum(sales) FILTER (year_of_sale = 2018) AS y2018,
    sum(sales) FILTER (coalesce(year_of_sale, 0) NOT BETWEEN 2014 AND 2018) AS other_years
FROM detail_rows
GROUP BY region
