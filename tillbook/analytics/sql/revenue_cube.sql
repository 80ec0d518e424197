-- uses: cleaning/clean_tables
SELECT grouping(year, category, customer_type)::INT AS subtotal_mask,
       year, category, customer_type,
       sum(line_total) AS revenue, sum(quantity)::BIGINT AS quantity,
       count(DISTINCT invoice_id) AS invoice_count, count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, year(invoice_date)::INT AS year FROM sales)
LEFT JOIN products USING (product_id)
LEFT JOIN customers USING (customer_id)
GROUP BY CUBE (year, category, customer_type)
HAVING count(*) > 0
