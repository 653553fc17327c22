SELECT * REPLACE (
    coalesce(
        MAP {
            'California': 'CA', 'New York': 'NY', 'Texas': 'TX', 'Florida': 'FL', 'Illinois': 'IL',
            'Pennsylvania': 'PA', 'Ohio': 'OH', 'Georgia': 'GA', 'North Carolina': 'NC'
        }[state],
        state
    ) AS state
)
FROM orders_central
