SELECT *, return_reason IS NOT NULL AS returned FROM order_returns
