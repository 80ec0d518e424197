-- uses: warehouse/loaded_tables
SELECT date_trunc('month', invoice_date)::DATE AS sale_month,
       listed.customer_type AS type_at_sale, today.customer_type AS type_today,
       sum(line_total) AS revenue
FROM last_charges JOIN last_bookings b USING (invoice_id, product_id)
ASOF LEFT JOIN customer_sightings listed
  ON b.customer_id = listed.customer_id AND (b.invoice_date + 1)::TIMESTAMP > listed.load_at
LEFT JOIN current_customers today ON b.customer_id = today.customer_id
GROUP BY 1, 2, 3
