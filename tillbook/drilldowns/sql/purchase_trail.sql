SELECT * FROM raw_purchases UNION ALL BY NAME SELECT * FROM purchase_loads
