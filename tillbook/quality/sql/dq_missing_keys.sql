-- uses: cleaning/clean_tables
SELECT 'purchases -> customers' AS relation, customer_id AS missing_id, count(*) AS orphan_rows
FROM purchases ANTI JOIN customers USING (customer_id) GROUP BY 2
UNION ALL
SELECT 'purchases -> products', product_id, count(*)
FROM purchases ANTI JOIN products USING (product_id) GROUP BY 2
UNION ALL
SELECT 'invoices -> products', product_id, count(*)
FROM charges ANTI JOIN products USING (product_id) GROUP BY 2
