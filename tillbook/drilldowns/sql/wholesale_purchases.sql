-- uses: cleaning/clean_tables
SELECT purchases.*, customer_type
FROM purchases JOIN customers USING (customer_id)
WHERE customer_type = 'wholesaler'
