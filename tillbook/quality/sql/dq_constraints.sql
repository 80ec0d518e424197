-- uses: cleaning/clean_tables
WITH judged AS (
    SELECT 'dim_customers' AS table_name, customer_id,
           unnest([if(customer_id IS NULL, 'null_key', NULL),
                   if(customer_type NOT IN ('private', 'wholesaler'), 'customer_type', NULL)])
               AS rule_name
    FROM customers
    UNION ALL BY NAME
    SELECT 'dim_products' AS table_name, product_id,
           unnest([if(product_id IS NULL, 'null_key', NULL),
                   if(length(item) > 200, 'item_length', NULL),
                   if(length(category) > 100, 'category_length', NULL)]) AS rule_name
    FROM products
    UNION ALL BY NAME
    SELECT 'src_purchases' AS table_name, invoice_id, f.product_id,
           unnest([if(try_cast(quantity AS INT) IS NULL, 'quantity_range', NULL),
                   if(c.customer_id IS NULL, 'customer_reference', NULL),
                   if(p.product_id IS NULL, 'product_reference', NULL)]) AS rule_name
    FROM purchases f
    LEFT JOIN customers c ON f.customer_id = c.customer_id
    LEFT JOIN products p ON f.product_id = p.product_id
    UNION ALL BY NAME
    SELECT 'src_invoices' AS table_name, invoice_id, f.product_id,
           unnest([if(try_cast(quantity AS INT) IS NULL, 'quantity_range', NULL),
                   if(abs(line_total) >= 99999999.995, 'line_total_range', NULL),
                   if(abs(cent_price) >= 100000000, 'price_range', NULL),
                   if(p.product_id IS NULL, 'product_reference', NULL)]) AS rule_name
    FROM invoices f LEFT JOIN products p ON f.product_id = p.product_id
)
SELECT table_name, rule_name, customer_id, product_id, invoice_id
FROM judged
WHERE rule_name IS NOT NULL
