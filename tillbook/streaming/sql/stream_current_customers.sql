-- uses: warehouse/loaded_tables
SELECT customer_id, customer_type, first_seen_at, load_at AS last_seen_at
FROM current_customers
JOIN (SELECT customer_id, min(load_at) AS first_seen_at FROM customer_loads GROUP BY 1)
    USING (customer_id)
