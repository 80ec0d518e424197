members AS (
    SELECT customer_id, date_trunc('month', min(invoice_date))::DATE AS cohort_month
    FROM purchases GROUP BY 1
),
cohorts AS (
    SELECT cohort_month, date_trunc('month', invoice_date)::DATE AS invoice_month, cohort_size,
           count(DISTINCT customer_id) AS active_customers,
           ((1000 * active_customers // cohort_size) * 0.001)::DECIMAL(3, 2) AS retention
    FROM purchases
    JOIN members USING (customer_id)
    JOIN (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY 1) USING (cohort_month)
    GROUP BY 1, 2, 3
)
