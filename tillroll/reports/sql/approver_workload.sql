SELECT
    trim(string_split(notes, '-')[2], ' ') AS approver,
    year(received_at)::INT AS received_year,
    count(*) AS return_count,
    count(DISTINCT order_id) AS order_count,
    count(*) - count(return_reason) AS without_reason
FROM order_returns
GROUP BY approver, received_year
