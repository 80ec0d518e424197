-- uses: cleaning/clean_tables
SELECT customer_id, min(invoice_date) AS first_purchase,
       date_trunc('month', first_purchase)::DATE AS cohort_month
FROM purchases
GROUP BY 1
