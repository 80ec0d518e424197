-- uses: cleaning/clean_tables
-- uses: plans/typed_rows
SELECT customer_type, count(DISTINCT c.customer_id) AS customer_count,
       count(DISTINCT s.customer_id) AS buyer_count, coalesce(sum(spend), 0) AS spend
FROM dim_customers c LEFT JOIN spending s ON c.customer_id = s.customer_id
GROUP BY 1
