-- uses: cleaning/clean_tables
SELECT invoice_id, product_id, quantity, line_total, price, item, category, products.list_price
FROM invoices LEFT JOIN products USING (product_id)
