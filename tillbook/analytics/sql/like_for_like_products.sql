-- uses: cleaning/clean_tables
WITH marked AS (
    SELECT category, month(invoice_date)::INT AS month, year(invoice_date) AS year,
           product_id, line_total,
           count(DISTINCT year(invoice_date))
               OVER (PARTITION BY product_id, month(invoice_date)) = 2 AS comparable
    FROM sales JOIN products USING (product_id)
    WHERE category IS NOT NULL AND year(invoice_date) IN (2014, 2015)
)
SELECT category, month, count(DISTINCT product_id) FILTER (comparable) AS comparable_products,
       coalesce(sum(line_total) FILTER (comparable AND year = 2014), 0) AS base_total,
       coalesce(sum(line_total) FILTER (comparable AND year = 2015), 0) AS target_total,
       coalesce(sum(line_total) FILTER (NOT comparable AND year = 2014), 0) AS dropped_total,
       coalesce(sum(line_total) FILTER (NOT comparable AND year = 2015), 0) AS new_total,
       target_total::DOUBLE / nullif(base_total, 0) - 1 AS lfl
FROM marked
GROUP BY 1, 2
