-- uses: cleaning/clean_tables
SELECT invoice_id AS InvoiceID, invoice_date AS date, customer_id AS CustomerID,
       product_id, quantity
FROM purchases
