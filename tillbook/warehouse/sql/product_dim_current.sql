-- uses: warehouse/loaded_tables
SELECT product_id, item, category, price, valid_from, load_at AS last_seen_at
FROM current_products
JOIN (SELECT product_id, max(load_at) AS valid_from FROM product_changes GROUP BY 1)
    USING (product_id)
