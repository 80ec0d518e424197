-- uses: cleaning/clean_tables
SELECT invoice_id, product_id, quantity, line_total, price, price_flag FROM invoices
