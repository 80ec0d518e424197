-- uses: warehouse/loaded_tables
WITH star_before AS (
    SELECT invoice_id, product_id, invoice_date, customer_id, c.quantity, line_total,
           customer_type, category
    FROM last_bookings FULL JOIN last_charges c USING (invoice_id, product_id)
    LEFT JOIN current_customers USING (customer_id)
    LEFT JOIN current_products USING (product_id)
),
star_after AS (
    SELECT invoice_id, product_id, invoice_date, customer_id, c.quantity, line_total,
           customer_type, category, true AS remains
    FROM (SELECT * FROM sent_bookings WHERE load_at::DATE <> '2016-02-01'
          QUALIFY row_number() OVER (PARTITION BY invoice_id, product_id
                                     ORDER BY load_at DESC, invoice_date DESC, customer_id DESC) = 1)
    FULL JOIN (SELECT * FROM sent_charges WHERE load_at::DATE <> '2016-02-01'
               QUALIFY load_at = max(load_at) OVER (PARTITION BY invoice_id, product_id)) c
        USING (invoice_id, product_id)
    LEFT JOIN (SELECT * FROM customer_sightings WHERE load_at::DATE <> '2016-02-01'
               QUALIFY load_at = max(load_at) OVER (PARTITION BY customer_id)) USING (customer_id)
    LEFT JOIN (SELECT * FROM product_sightings WHERE load_at::DATE <> '2016-02-01'
               QUALIFY load_at = max(load_at) OVER (PARTITION BY product_id)) USING (product_id)
)
SELECT invoice_id, product_id, if(remains, 'changed', 'removed') AS change_kind,
       a.invoice_date, a.customer_id, a.quantity, a.line_total, a.customer_type, a.category,
       (coalesce(a.line_total, 0) - coalesce(b.line_total, 0))::DECIMAL(38, 4) AS revenue_change
FROM star_before b LEFT JOIN star_after a USING (invoice_id, product_id)
WHERE remains IS NULL
   OR (a.invoice_date, a.customer_id, a.quantity, a.line_total, a.customer_type, a.category)
      IS DISTINCT FROM
      (b.invoice_date, b.customer_id, b.quantity, b.line_total, b.customer_type, b.category)
