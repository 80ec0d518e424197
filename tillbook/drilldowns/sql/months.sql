months AS (
    SELECT year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
           sum(line_total) AS line_total
    FROM sales GROUP BY ALL
)
