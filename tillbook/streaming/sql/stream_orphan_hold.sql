SELECT customer_id, count(*) AS held_rows, sum(coalesce(quantity, 0))::BIGINT AS held_units,
       min(load_at) AS first_held_at, known_at AS released_at
FROM purchase_loads
LEFT JOIN (SELECT customer_id, min(load_at) AS known_at FROM customer_loads GROUP BY 1)
    USING (customer_id)
WHERE customer_id IS NOT NULL AND (known_at IS NULL OR known_at > load_at)
GROUP BY ALL
