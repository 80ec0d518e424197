-- uses: cleaning/clean_tables
-- uses: plans/typed_rows
SELECT 'src_invoices' AS table_name, count(*) AS loaded_rows,
       (SELECT count(*) FROM invoices) - count(*) AS refused_rows,
       sum(quantity)::BIGINT AS sum_quantity, sum(amount) AS sum_line_total,
       sum(cent_price) AS sum_price
FROM src_invoices
UNION ALL
SELECT 'src_purchases', count(*), (SELECT count(*) FROM purchases) - count(*),
       sum(quantity)::BIGINT, NULL, NULL
FROM src_purchases
UNION ALL
SELECT 'dim_products', count(*), (SELECT count(*) FROM products) - count(*), NULL, NULL, NULL
FROM dim_products
UNION ALL
SELECT 'dim_customers', count(*), (SELECT count(*) FROM customers) - count(*), NULL, NULL, NULL
FROM dim_customers
