-- uses: cleaning/clean_tables
SELECT *
FROM (SELECT unnest(['lowest', 'highest']) AS side, unnest([rising, falling])::INT AS place,
             product_id, list_price
      FROM (SELECT *, row_number() OVER (ORDER BY list_price, product_id) AS rising,
                   count(*) OVER () + 1 - rising AS falling
            FROM products
            WHERE product_id IS NOT NULL AND list_price IS NOT NULL))
WHERE place <= 5
