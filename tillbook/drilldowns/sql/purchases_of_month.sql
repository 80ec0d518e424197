-- uses: cleaning/clean_tables
SELECT * FROM purchases WHERE year(invoice_date) = 2015 AND month(invoice_date) = 12
