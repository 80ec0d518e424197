-- uses: cleaning/clean_tables
WITH ranked AS (
    SELECT *, count(*) OVER () AS lines,
           row_number() OVER (
               ORDER BY (line_total * 10000)::HUGEINT * 1000000000000000000 // nullif(quantity, 0)
                        NULLS LAST,
                        invoice_id, product_id) AS position
    FROM invoices
    WHERE price_flag = 'invalid'
)
SELECT 'lowest' AS side, position::INT AS place, invoice_id, product_id, price, list_price
FROM ranked WHERE position <= 5
UNION ALL
SELECT 'highest', (lines - position + 1)::INT, invoice_id, product_id, price, list_price
FROM ranked WHERE position > lines - 5
