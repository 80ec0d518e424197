-- uses: deliveries/parsed_files
SELECT row_no, run_date, invoice_id, invoice_date, customer_id, product_id, quantity
FROM loaded
WHERE file_name = 'purchases.csv'
