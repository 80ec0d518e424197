-- uses: cleaning/clean_tables
SELECT product_id, item, category FROM products
