-- uses: deliveries/parsed_files
SELECT * FROM verdicts
