-- uses: cleaning/clean_tables
SELECT *, orphan_rows = 0 AS passed
FROM (
    SELECT 'purchases -> customers' AS relation, count(*) AS checked_rows,
           count(*) - count(d.customer_id) AS orphan_rows,
           count(DISTINCT f.customer_id) - count(DISTINCT d.customer_id) AS missing_keys
    FROM purchases f LEFT JOIN customers d ON f.customer_id = d.customer_id
    UNION ALL
    SELECT 'purchases -> products', count(*), count(*) - count(d.product_id),
           count(DISTINCT f.product_id) - count(DISTINCT d.product_id)
    FROM purchases f LEFT JOIN products d ON f.product_id = d.product_id
    UNION ALL
    SELECT 'invoices -> products', count(*), count(*) - count(d.product_id),
           count(DISTINCT f.product_id) - count(DISTINCT d.product_id)
    FROM charges f LEFT JOIN products d ON f.product_id = d.product_id
)
