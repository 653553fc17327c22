SELECT
    coalesce(
        MAP {
            'CALIFORNIA': 'CA', 'NEW YORK': 'NY', 'TEXAS': 'TX', 'FLORIDA': 'FL', 'ILLINOIS': 'IL',
            'PENNSYLVANIA': 'PA', 'OHIO': 'OH', 'GEORGIA': 'GA', 'NORTH CAROLINA': 'NC'
        }[upper(trim(state, ' '))],
        nullif(upper(trim(state, ' ')), '')
    ) AS state,
    year_of_sale,
    count(*) AS lines,
    sum(sales) AS total_sales,
    sum(profit) AS total_profit,
    sum(quantity)::BIGINT AS total_quantity
FROM order_lines
GROUP BY 1, 2
