-- uses: cleaning/clean_tables
SELECT invoice_id, product_id, list_price::DECIMAL(38, 4) * quantity AS list_value,
       list_value - line_total AS discount,
       line_total::DOUBLE / nullif(list_value, 0) - 1 AS price_change
FROM invoices
