-- uses: cleaning/clean_tables
SELECT invoice_id, product_id, invoice_date, year(invoice_date)::INT AS year,
       month(invoice_date)::INT AS month, customer_id, customer_type, item, category,
       quantity, line_total, price_flag
FROM (SELECT invoice_id, product_id, invoice_date, customer_id, i.quantity, line_total, price_flag
      FROM purchases FULL JOIN invoices i USING (invoice_id, product_id))
LEFT JOIN customers USING (customer_id)
LEFT JOIN products USING (product_id)
