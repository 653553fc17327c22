SELECT
    order_id,
    product_id,
    string_split(notes, '-')[2] AS signature,
    trim(signature, ' ') AS approver
FROM order_returns
