SELECT
    * EXCLUDE (feed, year_of_sale, notes),
    if(return_reason IS NULL, 'No', 'Yes') AS returned,
    (ship_date - order_date)::INT AS days_to_ship,
    year_of_sale,
    string_split(notes, '-')[1] AS return_notes,
    trim(string_split(notes, '-')[2], ' ') AS approver
FROM detail_rows
