-- uses: cleaning/clean_tables
-- uses: warehouse/loaded_tables
SELECT load_at, invoice_id, c.product_id, line_total::DOUBLE / nullif(quantity, 0) AS price,
       list_price,
       CASE WHEN p.product_id IS NULL THEN 'unknown_product'
            WHEN list_price IS NULL THEN 'no_list_price'
            WHEN quantity = 0 THEN 'zero_quantity'
            WHEN sign(line_total) * sign(quantity) <= 0 THEN 'not_positive'
            WHEN abs(line_total) > list_price::DECIMAL(38, 4) * abs(quantity) THEN 'above_list'
       END AS reason
FROM sent_charges c LEFT JOIN products p ON c.product_id = p.product_id
WHERE reason IS NOT NULL
