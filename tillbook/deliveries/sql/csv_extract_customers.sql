-- uses: deliveries/parsed_files
SELECT row_no, run_date, customer_id, customer_type FROM loaded WHERE file_name = 'customers.csv'
