-- uses: warehouse/loaded_tables
SELECT product_id, load_at AS valid_from, lead(load_at) OVER w AS valid_to,
       row_number() OVER w::INT AS version_no, price
FROM (SELECT * FROM product_sightings
      WINDOW seen AS (PARTITION BY product_id ORDER BY load_at)
      QUALIFY row_number() OVER seen = 1 OR price IS DISTINCT FROM lag(price) OVER seen)
WINDOW w AS (PARTITION BY product_id ORDER BY load_at)
