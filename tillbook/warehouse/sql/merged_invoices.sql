-- uses: cleaning/clean_tables
-- uses: warehouse/loaded_tables
SELECT * FROM last_charges
UNION ALL
SELECT *, NULL FROM charges ANTI JOIN last_charges USING (invoice_id, product_id)
