-- uses: cleaning/clean_tables
SELECT * FROM bookings
