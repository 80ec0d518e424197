-- uses: cleaning/clean_tables
WITH newcomers AS (
    SELECT customer_id, customer_type,
           date_trunc('month', min(invoice_date))::DATE AS first_purchase_month
    FROM purchases JOIN customers USING (customer_id)
    WHERE customer_type IS NOT NULL
    GROUP BY ALL
)
SELECT customer_type, first_purchase_month, count(*) AS new_customers,
       sum(count(*)) OVER (PARTITION BY customer_type ORDER BY first_purchase_month)::BIGINT
           AS new_customers_cum
FROM newcomers
GROUP BY 1, 2
