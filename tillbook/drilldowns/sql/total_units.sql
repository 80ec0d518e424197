-- uses: cleaning/clean_tables
SELECT coalesce(sum(quantity), 0)::BIGINT AS quantity FROM purchases
