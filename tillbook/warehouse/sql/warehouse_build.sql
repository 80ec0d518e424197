-- uses: warehouse/loaded_tables
SELECT date_trunc('month', invoice_date)::DATE AS sale_month, category, customer_type,
       count(*) AS fact_rows, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(line_total), 0) AS revenue
FROM (SELECT product_id, customer_id, invoice_date, c.quantity, line_total
      FROM last_bookings FULL JOIN last_charges c USING (invoice_id, product_id))
LEFT JOIN current_customers USING (customer_id)
LEFT JOIN current_products USING (product_id)
GROUP BY 1, 2, 3
