SELECT
    path,
    text_of['Order ID'] AS order_id,
    text_of['Product ID'] AS product_id,
    text_of['Product Name'] AS product_name,
    text_of['Region'] AS region,
    text_of['State'] AS state,
    date_of['Order Date'] AS order_date,
    date_of['Ship Date'] AS ship_date,
    number_of['Sales'] AS sales,
    whole_number_of['Quantity'] AS quantity,
    number_of['Profit'] AS profit,
    number_of['Discount'] AS discount
FROM csv_records
WHERE feed IN ('west', 'south')
