-- uses: cleaning/clean_tables
SELECT product_id, item, category, list_price AS price
FROM products
ORDER BY category NULLS LAST, price DESC NULLS LAST, product_id NULLS LAST
