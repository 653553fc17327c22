-- One row per row of the quota sheet and quota year.
SELECT
    region,
    unnest([2015, 2016, 2017, 2018]) AS year_of_sale,
    unnest([y2015, y2016, y2017, y2018]) AS quota
FROM region_quotas
