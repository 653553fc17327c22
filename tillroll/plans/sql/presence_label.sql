SELECT *, if(return_reason IS NULL, 'No', 'Yes') AS returned FROM order_returns
