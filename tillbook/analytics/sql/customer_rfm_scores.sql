-- uses: cleaning/clean_tables
WITH buyers AS (
    SELECT customer_id,
           ((SELECT max(invoice_date) FROM sales) - max(invoice_date))::INT AS recency_days,
           count(DISTINCT invoice_id) AS invoice_count, sum(line_total) AS revenue
    FROM sales GROUP BY 1
)
SELECT *, revenue::DOUBLE / invoice_count AS avg_check,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY invoice_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
