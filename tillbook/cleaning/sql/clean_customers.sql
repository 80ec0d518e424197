-- uses: cleaning/clean_tables
SELECT customer_id, customer_type FROM customers
