-- uses: warehouse/loaded_tables
SELECT s.invoice_id, s.product_id, invoice_date,
       line_total::DOUBLE / nullif(quantity, 0) AS price, listed.price AS list_price,
       CASE WHEN sign(line_total) * sign(quantity) = 1
             AND abs(line_total) <= listed.price::DECIMAL(38, 4) * abs(quantity)
            THEN 'valid' ELSE 'invalid' END AS price_flag,
       CASE WHEN sign(line_total) * sign(quantity) = 1
             AND abs(line_total) <= today.price::DECIMAL(38, 4) * abs(quantity)
            THEN 'valid' ELSE 'invalid' END AS current_flag
FROM last_sales s
ASOF LEFT JOIN product_sightings listed
  ON s.product_id = listed.product_id AND (s.invoice_date + 1)::TIMESTAMP > listed.load_at
LEFT JOIN current_products today ON s.product_id = today.product_id
