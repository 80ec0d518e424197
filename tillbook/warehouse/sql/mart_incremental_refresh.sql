-- uses: warehouse/loaded_tables
SELECT date_trunc('month', invoice_date)::DATE AS sale_month, product_id, count(*) AS sale_count,
       sum(quantity)::BIGINT AS quantity, sum(line_total) AS revenue
FROM last_sales
GROUP BY 1, 2
