-- uses: cleaning/clean_tables
WITH months AS (
    SELECT year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
           sum(line_total) AS line_total
    FROM sales GROUP BY ALL
)
SELECT *, line_total::DOUBLE / nullif(sum(line_total) OVER (PARTITION BY year), 0) AS month_share
FROM months
