-- uses: cleaning/clean_tables
SELECT customer_id, customer_type
FROM customers LEFT JOIN sales USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
HAVING coalesce(sum(cent_price * quantity), 0) <= 20000
