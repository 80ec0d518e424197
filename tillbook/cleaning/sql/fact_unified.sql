-- uses: cleaning/clean_tables
SELECT invoice_id, product_id, invoice_date, customer_id,
       p.quantity AS purchase_quantity, c.quantity AS invoice_quantity, line_total,
       CASE WHEN c.invoice_id IS NULL THEN 'purchase_only'
            WHEN p.invoice_id IS NULL THEN 'invoice_only'
            WHEN p.quantity = c.quantity THEN 'matched'
            ELSE 'quantity_differs' END AS match_status
FROM purchases p FULL JOIN charges c USING (invoice_id, product_id)
