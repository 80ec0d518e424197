-- uses: cleaning/clean_tables
WITH shapes(stages, table_name, row_count, column_count, filled_cells) AS (
    SELECT ['main', 'nulls'], 'customers', count(*), 2, count(customer_id) + count(customer_type)
    FROM raw_customers
    UNION ALL
    SELECT ['duplicates', 'anomaly'], 'customers', count(*), 2,
           count(customer_id) + count(customer_type)
    FROM customers
    UNION ALL
    SELECT ['main', 'nulls'], 'products', count(*), 4,
           count(product_id) + count(item) + count(category) + count(price)
    FROM raw_products
    UNION ALL
    SELECT ['duplicates'], 'products', count(*), 4,
           count(product_id) + count(item) + count(category) + count(list_price)
    FROM products
    UNION ALL
    SELECT ['anomaly'], 'products', count(*), 3, count(product_id) + count(item) + count(category)
    FROM products
    UNION ALL
    SELECT ['main', 'nulls'], 'purchases', count(*), 5, 5 * count(*) FROM bookings
    UNION ALL
    SELECT ['duplicates', 'anomaly'], 'purchases', count(*), 5, 5 * count(*) FROM purchases
    UNION ALL
    SELECT ['main', 'nulls', 'duplicates'], 'invoices', count(*), 5, 4 * count(*) + count(price)
    FROM invoices
    UNION ALL
    SELECT ['anomaly'], 'invoices', count(*), 6, 5 * count(*) + count(price) FROM invoices
)
SELECT unnest(stages) AS stage, table_name, row_count, column_count,
       row_count * column_count - filled_cells AS null_cells
FROM shapes
