-- uses: cleaning/clean_tables
WITH buyers AS (
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, customer_type, customer_id,
           sum(quantity)::BIGINT AS quantity
    FROM purchases JOIN customers USING (customer_id)
    WHERE customer_type IN ('private', 'wholesaler')
    GROUP BY ALL
)
SELECT invoice_month, customer_type,
       row_number() OVER (league ORDER BY quantity DESC, customer_id)::INT AS place,
       customer_id, quantity, quantity::DOUBLE / nullif(sum(quantity) OVER league, 0) AS unit_share
FROM buyers
WINDOW league AS (PARTITION BY invoice_month, customer_type)
QUALIFY place <= 5
