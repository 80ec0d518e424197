-- uses: warehouse/loaded_tables
SELECT customer_id, load_at AS valid_from, lead(load_at) OVER w AS valid_to,
       row_number() OVER w::INT AS version_no, customer_type
FROM customer_changes
WINDOW w AS (PARTITION BY customer_id ORDER BY load_at)
