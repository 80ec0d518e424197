-- uses: deliveries/parsed_files
WITH sound_days AS (SELECT run_date FROM verdicts GROUP BY 1 HAVING bool_and(loadable)),
stamps AS (
    SELECT run_date, run_date::TIMESTAMP AS load_at FROM sound_days
    UNION ALL SELECT max(run_date), max(run_date) + INTERVAL 5 HOUR FROM sound_days
),
recorded AS (SELECT * FROM loaded JOIN stamps USING (run_date)),
line_records AS (
    SELECT invoice_id, product_id, count(*) AS raw_rows,
           min(load_at) AS first_load_at, max(load_at) AS last_load_at
    FROM recorded WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
),
booked AS (
    SELECT invoice_id, product_id, invoice_date, customer_id
    FROM daily_bookings SEMI JOIN sound_days USING (run_date)
    QUALIFY row_number() OVER (PARTITION BY invoice_id, product_id
                               ORDER BY run_date DESC, invoice_date DESC, customer_id DESC) = 1
),
charged AS (
    SELECT * FROM daily_charges SEMI JOIN sound_days USING (run_date)
    QUALIFY run_date = max(run_date) OVER (PARTITION BY invoice_id, product_id)
),
customer_types AS (
    SELECT customer_id, customer_type FROM recorded WHERE file_name = 'customers.csv'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_at DESC, row_no DESC) = 1
),
categories AS (
    SELECT product_id, category FROM recorded WHERE file_name = 'products.csv'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_at DESC, row_no DESC) = 1
)
SELECT invoice_id, product_id, invoice_date, customer_id, customer_type, category, quantity,
       line_total, raw_rows, first_load_at, last_load_at
FROM booked FULL JOIN charged USING (invoice_id, product_id)
JOIN line_records USING (invoice_id, product_id)
LEFT JOIN customer_types USING (customer_id)
LEFT JOIN categories USING (product_id)
