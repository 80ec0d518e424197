-- uses: cleaning/clean_tables
SELECT product_id, sum(line_total) AS invoiced,
       coalesce(sum(cent_price * quantity), 0)::DECIMAL(38, 4) AS at_cent_prices
FROM sales
GROUP BY 1
