-- uses: cleaning/clean_tables
WITH counts AS (
    SELECT 'raw' AS stage, 'customers' AS table_name, count(*) - count(COLUMNS(*))
    FROM raw_customers
    UNION ALL BY NAME
    SELECT 'raw' AS stage, 'products' AS table_name, count(*) - count(COLUMNS(*))
    FROM raw_products
    UNION ALL BY NAME
    SELECT 'raw' AS stage, 'purchases' AS table_name, count(*) - count(COLUMNS(*))
    FROM raw_purchases
    UNION ALL BY NAME
    SELECT 'raw' AS stage, 'invoices' AS table_name, count(*) - count(COLUMNS(*))
    FROM raw_invoice_items
    UNION ALL BY NAME
    SELECT 'rolled_up' AS stage, 'customers' AS table_name, count(*) - count(COLUMNS(*))
    FROM raw_customers
    UNION ALL BY NAME
    SELECT 'rolled_up' AS stage, 'products' AS table_name, count(*) - count(COLUMNS(*))
    FROM raw_products
    UNION ALL BY NAME
    SELECT 'rolled_up' AS stage, 'purchases' AS table_name, count(*) - count(COLUMNS(*))
    FROM bookings
    UNION ALL BY NAME
    SELECT 'rolled_up' AS stage, 'invoices' AS table_name, count(*) - count(COLUMNS(*))
    FROM (SELECT invoice_id, product_id, quantity, line_total, price FROM invoices)
)
SELECT *
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (stage, table_name))
      INTO NAME column_name VALUE null_count)
WHERE null_count > 0
