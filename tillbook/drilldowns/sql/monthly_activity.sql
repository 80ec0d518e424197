-- uses: cleaning/clean_tables
SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, count(*) AS line_count,
       sum(quantity)::BIGINT AS quantity, count(DISTINCT customer_id) AS active_customers
FROM purchases
GROUP BY 1
