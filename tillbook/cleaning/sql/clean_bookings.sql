-- uses: cleaning/clean_tables
SELECT * EXCLUDE (quantity) FROM purchases
