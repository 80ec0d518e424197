-- uses: cleaning/clean_tables
SELECT invoice_id, product_id, quantity, line_total, cent_price::DECIMAL(38, 2) AS price
FROM invoices
