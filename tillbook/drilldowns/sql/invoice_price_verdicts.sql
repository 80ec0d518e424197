-- uses: cleaning/clean_tables
SELECT invoice_id, count(*) FILTER (price_flag = 'invalid') > 0 AS has_invalid_price
FROM invoices
GROUP BY 1
