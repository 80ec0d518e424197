-- uses: cleaning/clean_tables
SELECT date_trunc('month', invoice_date)::DATE AS sale_month, category,
       sum(if(quantity >= 0, line_total, 0)) AS gross_sales,
       gross_sales - sum(line_total) AS refunds,
       refunds::DOUBLE / nullif(gross_sales, 0) AS return_rate
FROM sales LEFT JOIN products USING (product_id)
GROUP BY 1, 2
