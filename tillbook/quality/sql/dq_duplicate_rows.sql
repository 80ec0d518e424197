-- uses: cleaning/clean_tables
SELECT *, count(*) OVER line AS copies,
       row_number() OVER (line ORDER BY invoice_date DESC, customer_id DESC) = 1 AS kept
FROM bookings
WINDOW line AS (PARTITION BY invoice_id, product_id)
QUALIFY copies > 1
