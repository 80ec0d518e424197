-- uses: warehouse/loaded_tables
WITH times(tested_at) AS (
    SELECT load_at FROM customer_loads UNION SELECT load_at FROM product_loads
    UNION SELECT load_at FROM purchase_loads UNION SELECT load_at FROM invoice_item_loads
),
c AS (
    SELECT * FROM times JOIN customer_sightings ON load_at <= tested_at
    QUALIFY load_at = max(load_at) OVER (PARTITION BY tested_at, customer_id)
),
p AS (
    SELECT * FROM times JOIN product_sightings ON load_at <= tested_at
    QUALIFY load_at = max(load_at) OVER (PARTITION BY tested_at, product_id)
),
b AS (
    SELECT * FROM times JOIN sent_bookings ON load_at <= tested_at
    QUALIFY row_number() OVER (PARTITION BY tested_at, invoice_id, product_id
                               ORDER BY load_at DESC, invoice_date DESC, customer_id DESC) = 1
),
i AS (
    SELECT * FROM times JOIN sent_charges ON load_at <= tested_at
    QUALIFY load_at = max(load_at) OVER (PARTITION BY tested_at, invoice_id, product_id)
),
f AS (
    SELECT tested_at, invoice_id, product_id, b.load_at IS NULL OR i.load_at IS NULL AS unmatched
    FROM b FULL JOIN i USING (tested_at, invoice_id, product_id)
),
tests(test, table_name, column_name, test_kind) AS (
    VALUES (1, 'customers', 'customer_type', 'not_null'), (2, 'products', 'item', 'not_null'),
           (3, 'products', 'category', 'not_null'), (4, 'products', 'price', 'not_null'),
           (5, 'customers', 'customer_id', 'unique'), (6, 'products', 'product_id', 'unique'),
           (7, 'fact', 'line_key', 'unique'), (8, 'customers', 'customer_type', 'accepted_values'),
           (9, 'purchases', 'customer_id', 'relationship'),
           (10, 'purchases', 'product_id', 'relationship'),
           (11, 'invoices', 'product_id', 'relationship'),
           (12, 'invoices', 'price', 'custom'), (13, 'fact', 'match_status', 'custom')
),
failures(tested_at, test) AS (
    SELECT tested_at, 1 FROM c WHERE customer_type IS NULL
    UNION ALL SELECT tested_at, 2 FROM p WHERE item IS NULL
    UNION ALL SELECT tested_at, 3 FROM p WHERE category IS NULL
    UNION ALL SELECT tested_at, 4 FROM p WHERE price IS NULL
    UNION ALL SELECT tested_at, 5 FROM c
    QUALIFY count(*) OVER (PARTITION BY tested_at, customer_id) > 1
    UNION ALL SELECT tested_at, 6 FROM p
    QUALIFY count(*) OVER (PARTITION BY tested_at, product_id) > 1
    UNION ALL SELECT tested_at, 7 FROM f
    QUALIFY count(*) OVER (PARTITION BY tested_at, invoice_id, product_id) > 1
    UNION ALL SELECT tested_at, 8 FROM c WHERE customer_type NOT IN ('private', 'wholesaler')
    UNION ALL SELECT tested_at, 9 FROM b ANTI JOIN c USING (tested_at, customer_id)
    UNION ALL SELECT tested_at, 10 FROM b ANTI JOIN p USING (tested_at, product_id)
    UNION ALL SELECT tested_at, 11 FROM i ANTI JOIN p USING (tested_at, product_id)
    UNION ALL SELECT tested_at, 12 FROM i LEFT JOIN p USING (tested_at, product_id)
    WHERE NOT coalesce(sign(line_total) * sign(quantity) = 1
                       AND abs(line_total) <= price::DECIMAL(38, 4) * abs(quantity), false)
    UNION ALL SELECT tested_at, 13 FROM f WHERE unmatched
)
SELECT tested_at AS load_at, table_name, column_name, test_kind,
       coalesce(n, 0) AS violations, n IS NULL AS passed
FROM (SELECT tested_at, unnest(range(1, 14)) AS test FROM times)
JOIN tests USING (test)
LEFT JOIN (SELECT tested_at, test, count(*) AS n FROM failures GROUP BY ALL) USING (tested_at, test)
