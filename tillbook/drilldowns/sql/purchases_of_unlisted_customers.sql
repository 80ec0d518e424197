-- uses: cleaning/clean_tables
SELECT * FROM purchases ANTI JOIN raw_customers USING (customer_id)
