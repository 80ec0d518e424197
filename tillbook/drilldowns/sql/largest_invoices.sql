-- uses: cleaning/clean_tables
SELECT invoice_id, sum(line_total) AS amount FROM charges GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
