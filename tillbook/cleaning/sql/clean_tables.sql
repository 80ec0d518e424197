customers AS (
    SELECT customer_id, customer_type
    FROM raw_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_no DESC) = 1
),
products AS (
    SELECT product_id, item, category, price AS list_price
    FROM raw_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_no DESC) = 1
),
bookings AS (
    SELECT invoice_id, product_id, invoice_date, customer_id,
           sum(coalesce(quantity, 0))::BIGINT AS quantity
    FROM raw_purchases
    WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL
      AND invoice_date IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
),
purchases AS (
    SELECT *
    FROM bookings
    QUALIFY row_number() OVER (
        PARTITION BY invoice_id, product_id ORDER BY invoice_date DESC, customer_id DESC) = 1
),
charges AS (
    SELECT invoice_id, product_id,
           sum(coalesce(quantity, 0))::BIGINT AS quantity,
           sum(coalesce(line_total, 0))::DECIMAL(38, 4) AS line_total
    FROM raw_invoice_items
    WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
),
invoices AS (
    SELECT charges.*, list_price,
           line_total::DOUBLE / nullif(quantity, 0) AS price,
           (sign(line_total) * sign(quantity)
                * (((abs(line_total) * 10000)::HUGEINT + 50 * abs(quantity::HUGEINT))
                    // nullif(100 * abs(quantity::HUGEINT), 0)))::DECIMAL(30, 0)
                * 0.01 AS cent_price,
           CASE WHEN sign(line_total) * sign(quantity) = 1
                 AND abs(line_total) <= list_price::DECIMAL(38, 4) * abs(quantity)
                THEN 'valid' ELSE 'invalid' END AS price_flag
    FROM charges LEFT JOIN products USING (product_id)
),
sales AS (
    SELECT invoices.*, invoice_date, customer_id
    FROM invoices JOIN purchases USING (invoice_id, product_id)
)
