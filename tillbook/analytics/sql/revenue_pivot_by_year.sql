-- uses: cleaning/clean_tables
SELECT category, month(invoice_date)::INT AS month,
       coalesce(sum(line_total) FILTER (year(invoice_date) = 2014), 0) AS y2014,
       coalesce(sum(line_total) FILTER (year(invoice_date) = 2015), 0) AS y2015,
       coalesce(sum(line_total) FILTER (year(invoice_date) NOT IN (2014, 2015)), 0) AS other_years,
       y2015::DOUBLE / nullif(y2014, 0) - 1 AS growth
FROM sales JOIN products USING (product_id)
GROUP BY 1, 2
