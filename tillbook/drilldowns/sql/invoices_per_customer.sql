-- uses: cleaning/clean_tables
SELECT customer_id, count(DISTINCT invoice_id) AS invoice_count FROM purchases GROUP BY 1
