-- uses: cleaning/clean_tables
WITH active AS (
    SELECT customer_id, date_trunc('month', invoice_date)::DATE AS sale_month,
           sum(line_total) AS amount
    FROM sales GROUP BY ALL
),
labelled AS (
    SELECT a.sale_month, a.amount,
           CASE WHEN a.sale_month = min(a.sale_month) OVER (PARTITION BY a.customer_id) THEN 'new'
                WHEN b.customer_id IS NOT NULL THEN 'retained'
                ELSE 'won_back' END AS buyer_status
    FROM active a
    LEFT JOIN active b
      ON a.customer_id = b.customer_id AND a.sale_month = b.sale_month + INTERVAL 1 MONTH
)
SELECT sale_month, buyer_status, count(*) AS customer_count, sum(amount) AS revenue,
       sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY sale_month), 0)
           AS revenue_share
FROM labelled
GROUP BY 1, 2
