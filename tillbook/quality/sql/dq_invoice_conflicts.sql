SELECT invoice_id, count(*) AS row_count, count(DISTINCT invoice_date) AS date_count,
       count(DISTINCT customer_id) AS customer_count,
       min(invoice_date) AS first_date, max(invoice_date) AS last_date
FROM raw_purchases
WHERE invoice_id IS NOT NULL
GROUP BY 1
HAVING date_count > 1 OR customer_count > 1
