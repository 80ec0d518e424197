-- uses: cleaning/clean_tables
SELECT product_id, item, min(product_id) OVER same AS first_product_id,
       count(*) OVER same AS product_count
FROM (SELECT *, trim(regexp_replace(lower(item), '[ \t\r\n]+', ' ', 'g'), ' ') AS name
      FROM products)
WHERE product_id IS NOT NULL AND name <> ''
WINDOW same AS (PARTITION BY name)
QUALIFY product_count > 1
