-- uses: cleaning/clean_tables
SELECT DISTINCT invoice_date, year(invoice_date)::INT AS year,
       quarter(invoice_date)::INT AS quarter, month(invoice_date)::INT AS month,
       isodow(invoice_date)::INT AS weekday
FROM purchases
