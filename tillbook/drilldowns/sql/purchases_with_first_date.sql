-- uses: cleaning/clean_tables
SELECT invoice_id, product_id, invoice_date, customer_id,
       min(invoice_date) OVER (PARTITION BY customer_id) AS first_purchase
FROM purchases
