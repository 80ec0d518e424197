-- uses: cleaning/clean_tables
-- uses: warehouse/loaded_tables
SELECT * FROM last_bookings
UNION ALL
SELECT *, NULL FROM purchases ANTI JOIN last_bookings USING (invoice_id, product_id)
