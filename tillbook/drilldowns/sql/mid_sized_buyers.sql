-- uses: cleaning/clean_tables
SELECT customer_id, count(DISTINCT invoice_id) AS invoice_count,
       sum(quantity)::BIGINT AS quantity, sum(line_total) AS revenue,
       max(invoice_date) AS last_sale, revenue::DOUBLE / invoice_count AS avg_check
FROM sales
GROUP BY 1
HAVING sum(sales.quantity) BETWEEN 6 AND 99
