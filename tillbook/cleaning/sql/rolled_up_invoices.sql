-- uses: cleaning/clean_tables
SELECT * FROM charges
