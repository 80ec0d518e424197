-- uses: warehouse/loaded_tables
SELECT product_id, load_at AS valid_from, lead(load_at) OVER w AS valid_to,
       row_number() OVER w::INT AS version_no, item, category, price
FROM product_changes
WINDOW w AS (PARTITION BY product_id ORDER BY load_at)
