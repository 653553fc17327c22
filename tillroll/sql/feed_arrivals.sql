-- The day on which each row of the five tables arrived.
SELECT 'central' AS feed, loaded_at::DATE AS arrival_date FROM orders_central
UNION ALL SELECT 'west', loaded_at::DATE FROM orders_west
UNION ALL SELECT 'east', loaded_at::DATE FROM orders_east
UNION ALL SELECT 'south', loaded_at::DATE FROM orders_south
UNION ALL SELECT 'returns', received_at::DATE FROM order_returns
