needed(file_name, position, column_name, kind) AS (
    VALUES ('customers.csv', 1, 'CustomerID', 'whole'),
           ('customers.csv', 2, 'customer_type', 'text'),
           ('products.csv', 1, 'product_id', 'whole'),
           ('products.csv', 2, 'item', 'text'),
           ('products.csv', 3, 'category', 'text'),
           ('products.csv', 4, 'price', 'money'),
           ('purchases.csv', 1, 'InvoiceID', 'whole'),
           ('purchases.csv', 2, 'date', 'date'),
           ('purchases.csv', 3, 'CustomerID', 'whole'),
           ('purchases.csv', 4, 'product_id', 'whole'),
           ('purchases.csv', 5, 'quantity', 'whole'),
           ('invoice_items.csv', 1, 'InvoiceID', 'whole'),
           ('invoice_items.csv', 2, 'product_id', 'whole'),
           ('invoice_items.csv', 3, 'quantity', 'whole'),
           ('invoice_items.csv', 4, 'line_total', 'money')
),
headers AS (
    SELECT run_date, file_name, unnest(names) AS column_name,
           generate_subscripts(names, 1)::INT AS column_no
    FROM (SELECT DISTINCT run_date, file_name, string_split(header_text, ',') AS names
          FROM csv_records)
),
records AS (
    SELECT row_no, run_date, file_name,
           regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields,
           len(fields) > len(string_split(header_text, ',')) AS too_long
    FROM csv_records
    WHERE record_text <> ''
),
texts AS (
    SELECT row_no, run_date, file_name, too_long, column_name, fields[column_no] AS field,
           if(field LIKE '"%"', replace(regexp_extract(field, '(?s)^"(.*)"$', 1), '""', '"'), field)
               AS unquoted
    FROM records JOIN headers USING (run_date, file_name)
),
cells AS (
    SELECT *,
           CASE WHEN unquoted NOT IN (
               '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
               '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
                THEN unquoted END AS text,
           CASE WHEN regexp_full_match(unquoted, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN trim(unquoted) END AS numeral
    FROM texts
),
typed_cells AS (
    SELECT *,
           CASE WHEN kind = 'whole' AND try_cast(numeral AS DECIMAL(38, 18)) % 1 = 0
                THEN try_cast(try_cast(numeral AS DECIMAL(38, 0)) AS BIGINT) END AS whole,
           CASE WHEN kind = 'money'
                THEN try_cast(round(try_cast(numeral AS DECIMAL(38, 20)), 4)::VARCHAR
                              AS DECIMAL(18, 4)) END AS money,
           CASE WHEN kind = 'date' AND regexp_full_match(text, '\d{4}-\d{2}-\d{2}')
                THEN try_cast(text AS DATE) END AS day,
           kind <> 'text' AND text IS NOT NULL
               AND whole IS NULL AND money IS NULL AND day IS NULL AS mistyped
    FROM cells JOIN needed USING (file_name, column_name)
),
bad AS (
    SELECT row_no, run_date, file_name, 'too_many_fields' AS reason,
           NULL::VARCHAR AS column_name, NULL::VARCHAR AS field_text
    FROM records WHERE too_long
    UNION ALL
    SELECT row_no, run_date, file_name, 'bad_value',
           arg_min(column_name, position), arg_min(text, position)
    FROM typed_cells WHERE mistyped AND NOT too_long
    GROUP BY 1, 2, 3
),
verdicts AS (
    SELECT run_date, file_name, coalesce(r.n, 0) AS record_count, coalesce(b.n, 0) AS bad_records,
           (wanted - found)::INT AS missing_columns, (width - found)::INT AS extra_columns,
           CASE WHEN width IS NULL THEN 'absent' WHEN missing_columns > 0 THEN 'bad_header'
                WHEN bad_records > 0 THEN 'bad_records' WHEN record_count = 0 THEN 'empty'
                ELSE 'ok' END AS status,
           status IN ('ok', 'empty') AS loadable
    FROM (SELECT run_date, unnest((SELECT list(DISTINCT file_name) FROM needed)) AS file_name
          FROM (SELECT DISTINCT run_date FROM csv_records))
    JOIN (SELECT file_name, count(*) AS wanted FROM needed GROUP BY 1) USING (file_name)
    LEFT JOIN (SELECT run_date, file_name, count(*) AS width, count(kind) AS found
               FROM headers LEFT JOIN needed USING (file_name, column_name)
               GROUP BY 1, 2) USING (run_date, file_name)
    LEFT JOIN (SELECT run_date, file_name, count(*) AS n FROM records GROUP BY 1, 2) r
        USING (run_date, file_name)
    LEFT JOIN (SELECT run_date, file_name, count(*) AS n FROM bad GROUP BY 1, 2) b
        USING (run_date, file_name)
),
loaded AS (
    SELECT row_no, run_date, file_name,
           max(whole) FILTER (column_name = 'InvoiceID') AS invoice_id,
           max(day) FILTER (column_name = 'date') AS invoice_date,
           max(whole) FILTER (column_name = 'CustomerID') AS customer_id,
           max(text) FILTER (column_name = 'customer_type') AS customer_type,
           max(whole) FILTER (column_name = 'product_id') AS product_id,
           max(text) FILTER (column_name = 'item') AS item,
           max(text) FILTER (column_name = 'category') AS category,
           max(money) FILTER (column_name = 'price') AS price,
           max(whole) FILTER (column_name = 'quantity') AS quantity,
           max(money) FILTER (column_name = 'line_total') AS line_total
    FROM typed_cells JOIN verdicts USING (run_date, file_name)
    WHERE loadable
    GROUP BY 1, 2, 3
),
daily_products AS (
    SELECT run_date, product_id, item, category, price
    FROM loaded
    WHERE file_name = 'products.csv'
    QUALIFY row_number() OVER (PARTITION BY run_date, product_id ORDER BY row_no DESC) = 1
),
daily_bookings AS (
    SELECT run_date, invoice_id, product_id, invoice_date, customer_id,
           sum(coalesce(quantity, 0))::BIGINT AS quantity
    FROM loaded
    WHERE file_name = 'purchases.csv' AND invoice_id IS NOT NULL AND product_id IS NOT NULL
      AND invoice_date IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
),
daily_charges AS (
    SELECT *, line_total::DOUBLE / nullif(quantity, 0) AS price
    FROM (SELECT run_date, invoice_id, product_id, sum(coalesce(quantity, 0))::BIGINT AS quantity,
                 sum(coalesce(line_total, 0)) AS line_total
          FROM loaded
          WHERE file_name = 'invoice_items.csv'
            AND invoice_id IS NOT NULL AND product_id IS NOT NULL
          GROUP BY ALL)
)
