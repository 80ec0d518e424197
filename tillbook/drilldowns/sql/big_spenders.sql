-- uses: cleaning/clean_tables
SELECT customer_id, sum(cent_price * quantity)::DECIMAL(38, 4) AS spend
FROM sales
GROUP BY 1
HAVING spend > 20000
