SELECT
    order_id,
    product_id,
    notes,
    string_split(notes, '-')[1] AS return_notes,
    string_split(notes, '-')[2] AS signature
FROM order_returns
