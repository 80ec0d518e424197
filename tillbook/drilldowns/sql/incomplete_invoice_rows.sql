SELECT * REPLACE (coalesce(quantity, 0) AS quantity, coalesce(line_total, 0) AS line_total),
       r.quantity IS NULL AS quantity_missing, r.line_total IS NULL AS line_total_missing
FROM raw_invoice_items r
WHERE r.quantity IS NULL OR r.line_total IS NULL
