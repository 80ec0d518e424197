-- uses: cleaning/clean_tables
SELECT r.invoice_id, r.product_id, r.customer_id, r.invoice_date AS return_date,
       -r.quantity AS returned_units, o.invoice_id AS origin_invoice_id,
       o.quantity AS origin_units, (r.invoice_date - o.invoice_date)::INT AS days_held
FROM purchases r
LEFT JOIN (SELECT * FROM purchases WHERE quantity > 0) o
  ON r.customer_id = o.customer_id AND r.product_id = o.product_id
 AND o.invoice_date <= r.invoice_date
WHERE r.quantity < 0
QUALIFY row_number() OVER (
    PARTITION BY r.invoice_id, r.product_id ORDER BY o.invoice_date DESC, o.invoice_id DESC) = 1
