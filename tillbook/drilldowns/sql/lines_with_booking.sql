-- uses: cleaning/clean_tables
SELECT invoice_id, product_id, invoice_date, customer_id, c.quantity, line_total
FROM charges c LEFT JOIN purchases USING (invoice_id, product_id)
