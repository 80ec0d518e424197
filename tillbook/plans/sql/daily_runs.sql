daily_customers AS (
    SELECT DISTINCT run_date, customer_id FROM loaded WHERE file_name = 'customers.csv'
),
daily_purchases AS (
    SELECT *
    FROM daily_bookings
    QUALIFY row_number() OVER (PARTITION BY run_date, invoice_id, product_id
                               ORDER BY invoice_date DESC, customer_id DESC) = 1
),
counted(run_date, kind) AS (
    SELECT run_date, 'customer' FROM daily_customers
    UNION ALL SELECT run_date, 'product' FROM daily_products
    UNION ALL SELECT run_date, 'purchase' FROM daily_purchases
    UNION ALL SELECT run_date, 'invoice' FROM daily_charges
    UNION ALL SELECT run_date, 'orphan'
    FROM daily_purchases ANTI JOIN daily_customers USING (run_date, customer_id)
    UNION ALL SELECT run_date, 'orphan'
    FROM daily_purchases ANTI JOIN daily_products USING (run_date, product_id)
    UNION ALL SELECT run_date, 'orphan'
    FROM daily_charges ANTI JOIN daily_products USING (run_date, product_id)
),
extracted AS (
    SELECT run_date,
           count(*) FILTER (kind = 'customer') AS customers,
           count(*) FILTER (kind = 'product') AS products,
           count(*) FILTER (kind = 'purchase') AS purchases,
           count(*) FILTER (kind = 'invoice') AS invoices,
           count(*) FILTER (kind = 'orphan') AS orphans
    FROM (SELECT run_date FROM verdicts GROUP BY 1 HAVING bool_and(loadable))
    LEFT JOIN counted USING (run_date)
    GROUP BY 1
),
runs AS (
    SELECT run_date,
           CASE WHEN orphans IS NULL THEN 'failed_extract' WHEN orphans > 0 THEN 'failed_references'
                ELSE 'published' END AS status,
           customers, products, purchases, invoices, orphans
    FROM (SELECT DISTINCT run_date FROM csv_records) LEFT JOIN extracted USING (run_date)
)
