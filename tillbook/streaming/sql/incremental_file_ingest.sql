-- uses: warehouse/loaded_tables
SELECT * FROM last_bookings
