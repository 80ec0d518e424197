-- uses: deliveries/parsed_files
SELECT row_no, run_date, product_id, item, category, price
FROM loaded
WHERE file_name = 'products.csv'
