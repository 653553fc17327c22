SELECT
    text_of['Order ID'] AS order_id,
    text_of['Product ID'] AS product_id,
    text_of['Product'] AS product_name,
    coalesce(text_of['Region'], 'Central') AS region,
    coalesce(
        MAP {
            'California': 'CA', 'New York': 'NY', 'Texas': 'TX', 'Florida': 'FL', 'Illinois': 'IL',
            'Pennsylvania': 'PA', 'Ohio': 'OH', 'Georgia': 'GA', 'North Carolina': 'NC'
        }[text_of['State']],
        text_of['State']
    ) AS state,
    try(make_date(
        whole_number_of['Order Year'], whole_number_of['Order Month'], whole_number_of['Order Day']
    )) AS order_date,
    try(make_date(
        whole_number_of['Ship Year'], whole_number_of['Ship Month'], whole_number_of['Ship Day']
    )) AS ship_date,
    number_of['Sales'] AS sales,
    whole_number_of['Quantity'] AS quantity,
    number_of['Profit'] AS profit,
    number_of['Discounts'] AS discount
FROM csv_records
WHERE feed = 'central' AND text_of['Order ID'] IS NOT NULL
