-- uses: cleaning/clean_tables
-- uses: plans/typed_rows
WITH cohort AS (
    SELECT customer_id FROM src_purchases
    GROUP BY 1 HAVING strftime(min(invoice_date), '%Y-%m') = '2014-12'
),
sellers AS (SELECT product_id, sum(spend) AS spend FROM spending GROUP BY 1)
SELECT 'retention' AS report, strftime(invoice_date, '%Y-%m') AS subject,
       count(DISTINCT customer_id) AS active_customers,
       ((1000 * active_customers // (SELECT count(*) FROM cohort)) * 0.001)::DECIMAL(3, 2)
           AS retention
FROM src_purchases SEMI JOIN cohort USING (customer_id)
GROUP BY 2
UNION ALL
SELECT 'under_spend', customer_id::VARCHAR, NULL, NULL
FROM dim_customers LEFT JOIN spending USING (customer_id)
GROUP BY customer_id
HAVING coalesce(sum(spend), 0) <= 20000
UNION ALL
SELECT 'pareto', product_id::VARCHAR, NULL, NULL
FROM (SELECT *, sum(spend) OVER (ORDER BY spend DESC) AS running, sum(spend) OVER () AS total
      FROM sellers)
WHERE total <> 0 AND sign(total) * (10 * running - 7 * total) <= 0
