-- uses: cleaning/clean_tables
SELECT * FROM customers WHERE customer_type = 'wholesaler'
