-- uses: cleaning/clean_tables
SELECT product_id, list_price FROM products WHERE product_id IS NOT NULL AND list_price IS NOT NULL
