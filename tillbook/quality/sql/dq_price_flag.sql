-- uses: cleaning/clean_tables
SELECT invoice_id, product_id, price, list_price, price_flag FROM invoices
