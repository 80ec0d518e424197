-- uses: cleaning/clean_tables
SELECT product_id, nullif(item, '') AS item, nullif(category, '') AS category FROM products
