-- uses: cleaning/clean_tables
SELECT table_name, customer_id, product_id, invoice_id, copies, variants
FROM (
    SELECT 'customers' AS table_name, customer_id, count(*) AS copies,
           count(DISTINCT [customer_type]) AS variants
    FROM raw_customers GROUP BY customer_id
    UNION ALL BY NAME
    SELECT 'products' AS table_name, product_id, count(*) AS copies,
           count(DISTINCT [item, category, price::VARCHAR]) AS variants
    FROM raw_products GROUP BY product_id
    UNION ALL BY NAME
    SELECT 'purchases' AS table_name, invoice_id, product_id, count(*) AS copies,
           count(*) AS variants
    FROM bookings GROUP BY invoice_id, product_id
)
WHERE copies > 1
