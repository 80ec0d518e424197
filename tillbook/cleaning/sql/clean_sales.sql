-- uses: cleaning/clean_tables
SELECT invoice_id, product_id, invoice_date, customer_id, quantity, line_total FROM sales
