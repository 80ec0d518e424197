-- uses: cleaning/clean_tables
SELECT product_id, item, category, list_price AS price FROM products
