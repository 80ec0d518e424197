-- uses: cleaning/clean_tables
SELECT *
FROM customers c
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = c.customer_id)
