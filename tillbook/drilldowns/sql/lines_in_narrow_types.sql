-- uses: cleaning/clean_tables
SELECT invoice_id, product_id, try_cast(quantity AS INT) AS quantity,
       if(abs(line_total) < 99999999.995, line_total, NULL)::DECIMAL(10, 2) AS line_total
FROM charges
