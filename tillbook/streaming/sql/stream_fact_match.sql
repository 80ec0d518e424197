SELECT invoice_id, product_id, purchase_at, invoice_at,
       CASE WHEN invoice_at IS NULL THEN 'purchase_only'
            WHEN purchase_at IS NULL THEN 'invoice_only'
            WHEN greatest(purchase_at, invoice_at)
                 <= least(purchase_at, invoice_at) + INTERVAL 72 HOURS THEN 'matched'
            ELSE 'matched_late' END AS match_status
FROM (SELECT invoice_id, product_id, min(load_at) AS purchase_at FROM purchase_loads GROUP BY ALL)
FULL JOIN (SELECT invoice_id, product_id, min(load_at) AS invoice_at
           FROM invoice_item_loads GROUP BY ALL) USING (invoice_id, product_id)
WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL
