WITH outcomes(table_name, outcome) AS (
    VALUES ('purchases', 'kept'), ('purchases', 'null_key'), ('purchases', 'superseded'),
           ('invoices', 'kept'), ('invoices', 'null_key')
),
judged AS (
    SELECT 'purchases' AS table_name,
           CASE WHEN incomplete THEN 'null_key'
                WHEN rank() OVER (PARTITION BY incomplete, invoice_id, product_id
                                  ORDER BY invoice_date DESC, customer_id DESC) = 1 THEN 'kept'
                ELSE 'superseded' END AS outcome,
           quantity, NULL::DECIMAL(18, 4) AS line_total
    FROM (SELECT *, invoice_id IS NULL OR product_id IS NULL
                    OR invoice_date IS NULL OR customer_id IS NULL AS incomplete
          FROM raw_purchases)
    UNION ALL
    SELECT 'invoices',
           CASE WHEN invoice_id IS NULL OR product_id IS NULL THEN 'null_key' ELSE 'kept' END,
           quantity, line_total
    FROM raw_invoice_items
)
SELECT table_name, outcome, count(judged.outcome) AS raw_rows,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       CASE WHEN table_name = 'invoices' THEN coalesce(sum(line_total), 0) END AS line_total
FROM outcomes LEFT JOIN judged USING (table_name, outcome)
GROUP BY table_name, outcome
