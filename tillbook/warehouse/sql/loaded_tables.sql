customer_sightings AS (
    SELECT * FROM customer_loads WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, load_at ORDER BY row_no DESC) = 1
),
product_sightings AS (
    SELECT * FROM product_loads WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, load_at ORDER BY row_no DESC) = 1
),
customer_changes AS (
    SELECT * FROM customer_sightings
    WINDOW w AS (PARTITION BY customer_id ORDER BY load_at)
    QUALIFY row_number() OVER w = 1 OR customer_type IS DISTINCT FROM lag(customer_type) OVER w
),
product_changes AS (
    SELECT * FROM product_sightings
    WINDOW w AS (PARTITION BY product_id ORDER BY load_at)
    QUALIFY row_number() OVER w = 1 OR item IS DISTINCT FROM lag(item) OVER w
         OR category IS DISTINCT FROM lag(category) OVER w
         OR price IS DISTINCT FROM lag(price) OVER w
),
current_customers AS (
    SELECT * FROM customer_sightings QUALIFY load_at = max(load_at) OVER (PARTITION BY customer_id)
),
current_products AS (
    SELECT * FROM product_sightings QUALIFY load_at = max(load_at) OVER (PARTITION BY product_id)
),
sent_bookings AS (
    SELECT invoice_id, product_id, invoice_date, customer_id,
           sum(coalesce(quantity, 0))::BIGINT AS quantity, load_at
    FROM purchase_loads
    WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL
      AND invoice_date IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
),
sent_charges AS (
    SELECT invoice_id, product_id, sum(coalesce(quantity, 0))::BIGINT AS quantity,
           sum(coalesce(line_total, 0)) AS line_total, load_at
    FROM invoice_item_loads
    WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
),
last_bookings AS (
    SELECT * FROM sent_bookings
    QUALIFY row_number() OVER (PARTITION BY invoice_id, product_id
                               ORDER BY load_at DESC, invoice_date DESC, customer_id DESC) = 1
),
last_charges AS (
    SELECT * FROM sent_charges
    QUALIFY load_at = max(load_at) OVER (PARTITION BY invoice_id, product_id)
),
last_sales AS (
    SELECT invoice_id, product_id, invoice_date, c.quantity, line_total
    FROM last_charges c JOIN last_bookings USING (invoice_id, product_id)
)
