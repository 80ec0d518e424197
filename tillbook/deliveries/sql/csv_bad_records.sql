-- uses: deliveries/parsed_files
SELECT * FROM bad SEMI JOIN needed USING (file_name)
