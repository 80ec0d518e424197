-- uses: deliveries/parsed_files
-- uses: plans/daily_runs
WITH exported_customers AS (
    SELECT run_date, customer_id,
           customer_id IS NOT NULL
               AND coalesce(customer_type IN ('private', 'wholesaler'), true) AS customer_fits
    FROM loaded WHERE file_name = 'customers.csv'
    QUALIFY row_number() OVER (PARTITION BY run_date, customer_id ORDER BY row_no DESC) = 1
),
exported_products AS (
    SELECT run_date, product_id,
           product_id IS NOT NULL AND coalesce(length(item), 0) <= 200
               AND coalesce(length(category), 0) <= 100 AS product_fits
    FROM daily_products
),
exported(source_run, table_name, fits, quantity, amount) AS (
    SELECT run_date, 'customers', customer_fits, NULL, NULL FROM exported_customers
    UNION ALL SELECT run_date, 'products', product_fits, NULL, NULL FROM exported_products
    UNION ALL
    SELECT run_date, 'purchases',
           customer_fits AND product_fits AND try_cast(quantity AS INT) IS NOT NULL, quantity, NULL
    FROM daily_purchases
    LEFT JOIN exported_customers USING (run_date, customer_id)
    LEFT JOIN exported_products USING (run_date, product_id)
    UNION ALL
    SELECT run_date, 'invoices',
           product_fits AND try_cast(quantity AS INT) IS NOT NULL
               AND abs(round(line_total, 2)) < 100000000,
           quantity, round(line_total, 2)
    FROM daily_charges LEFT JOIN exported_products USING (run_date, product_id)
),
handovers AS (
    SELECT run_date, source_run,
           unnest(['customers', 'products', 'purchases', 'invoices']) AS table_name
    FROM (SELECT run_date, max(run_date) FILTER (status <> 'failed_extract')
                               OVER (ORDER BY run_date) AS source_run
          FROM runs)
)
SELECT run_date, table_name, source_run, count(exported.table_name) AS file_rows,
       count(*) FILTER (fits) AS loaded_rows, (sum(quantity) FILTER (fits))::BIGINT AS sum_quantity,
       (sum(amount) FILTER (fits))::DECIMAL(38, 2) AS sum_line_total
FROM handovers LEFT JOIN exported USING (source_run, table_name)
GROUP BY ALL
