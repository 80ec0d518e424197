SELECT *, CASE WHEN quantity < 0 THEN 'return' ELSE 'purchase' END AS direction FROM raw_purchases
