-- Every record of the CSV files, with maps from header name to its text, number and date.
WITH files AS (
    SELECT path, feed, string_split_regex(ltrim(decode(content), chr(65279)), '\r?\n') AS lines
    FROM csv_files
),
split AS (
    SELECT
        path,
        feed,
        [
            [
                nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ]
            FOR line IN lines IF line <> ''
        ] AS records
    FROM files
    WHERE lines[1] <> ''
),
padded AS (
    SELECT path, feed, header, list_resize(fields, len(header)) AS fields
    FROM (SELECT path, feed, records[1] AS header, unnest(records[2:]) AS fields FROM split)
)
SELECT
    path,
    feed,
    map(header, fields) AS text_of,
    map(header, [
        if(regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
            try_cast(field AS DOUBLE), NULL)
        FOR field IN fields
    ]) AS number_of,
    map(header, [
        if(regexp_full_match(field, '\d{4}-\d\d-\d\d'), try_cast(field AS DATE), NULL)
        FOR field IN fields
    ]) AS date_of,
    map(header, [
        if(number % 1 = 0, try_cast(number AS INT), NULL) FOR number IN map_values(number_of)
    ]) AS whole_number_of
FROM padded
