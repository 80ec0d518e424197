-- uses: warehouse/loaded_tables
WITH known_sales AS (
    SELECT invoice_date, line_total
    FROM (SELECT * FROM sent_charges WHERE load_at < TIMESTAMP '2016-02-02'
          QUALIFY load_at = max(load_at) OVER (PARTITION BY invoice_id, product_id))
    JOIN (SELECT * FROM sent_bookings WHERE load_at < TIMESTAMP '2016-02-02'
          QUALIFY row_number() OVER (PARTITION BY invoice_id, product_id
                                     ORDER BY load_at DESC, invoice_date DESC) = 1)
        USING (invoice_id, product_id)
)
SELECT invoice_date, count(known) AS known_sales, count(final) AS final_sales,
       coalesce(sum(known), 0) AS known_revenue, coalesce(sum(final), 0) AS final_revenue,
       final_revenue - known_revenue AS difference
FROM (SELECT invoice_date, line_total AS known FROM known_sales
      UNION ALL BY NAME
      SELECT invoice_date, line_total AS final FROM last_sales)
WHERE invoice_date < DATE '2016-02-01'
GROUP BY 1
