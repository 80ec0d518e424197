-- uses: cleaning/clean_tables
SELECT customer_id, sum(quantity)::BIGINT AS quantity
FROM purchases JOIN customers USING (customer_id)
WHERE customer_type = 'wholesaler' AND invoice_date BETWEEN DATE '2015-12-01' AND DATE '2015-12-31'
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 5
