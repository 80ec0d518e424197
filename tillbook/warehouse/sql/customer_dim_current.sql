-- uses: warehouse/loaded_tables
SELECT customer_id, customer_type, valid_from, load_at AS last_seen_at
FROM current_customers
JOIN (SELECT customer_id, max(load_at) AS valid_from FROM customer_changes GROUP BY 1)
    USING (customer_id)
