WITH headed AS (
    SELECT *, string_split_regex(ltrim(decode(content), chr(65279)), '\r?\n')[1] AS header
    FROM csv_files
),
compared AS (
    SELECT
        *,
        string_split(header, ',') AS own,
        first(own) OVER (PARTITION BY feed ORDER BY arrived_at, path) AS baseline
    FROM headed
    WHERE header <> ''
)
SELECT
    feed,
    header,
    count(*) AS files,
    min(arrived_at) AS first_arrived,
    max(arrived_at) AS last_arrived,
    max(len(own))::INT AS column_count,
    max(len([
        pair FOR pair IN list_zip(own, baseline) IF pair[1] IS DISTINCT FROM pair[2]
    ]))::INT AS changed_positions
FROM compared
GROUP BY feed, header
