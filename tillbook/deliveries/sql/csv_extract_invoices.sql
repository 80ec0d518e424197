-- uses: deliveries/parsed_files
SELECT * FROM daily_charges
