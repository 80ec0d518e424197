-- uses: cleaning/clean_tables
SELECT month(invoice_date)::INT AS month,
       coalesce(sum(line_total) FILTER (year(invoice_date) = 2014), 0) AS base_total,
       coalesce(sum(line_total) FILTER (year(invoice_date) = 2015), 0) AS target_total,
       target_total::DOUBLE / nullif(base_total, 0) - 1 AS lfl
FROM sales JOIN products USING (product_id)
WHERE category = 'Bakery & Snacks'
GROUP BY 1
