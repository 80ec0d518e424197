-- uses: cleaning/clean_tables
SELECT customer_id, sum(line_total)::DOUBLE / count(DISTINCT invoice_id) AS avg_check, customer_type
FROM sales LEFT JOIN customers USING (customer_id)
GROUP BY ALL
HAVING sum(quantity) > 5 AND sum(quantity) < 100
ORDER BY (sum(line_total) * 10000)::HUGEINT * 1000000000000 // count(DISTINCT invoice_id) DESC,
         customer_id
LIMIT 10
