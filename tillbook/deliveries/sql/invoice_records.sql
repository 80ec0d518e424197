-- uses: deliveries/parsed_files
SELECT row_no, run_date, invoice_id, product_id, quantity, line_total
FROM loaded
WHERE file_name = 'invoice_items.csv'
