WITH marked AS (
    SELECT *, invoice_id IS NOT NULL AND product_id IS NOT NULL
              AND load_at > min(load_at) OVER (PARTITION BY invoice_id, product_id) AS resent
    FROM purchase_loads
),
loads AS (
    SELECT load_at, count(*) AS row_count,
           count(*) FILTER (invoice_id IS NULL OR product_id IS NULL
                            OR invoice_date IS NULL OR customer_id IS NULL) AS null_key_rows,
           count(*) FILTER (load_at::DATE - invoice_date > 7) AS late_rows,
           count(*) FILTER (resent) AS resent_rows,
           list_sort(list((invoice_id, product_id, invoice_date, customer_id, quantity)::VARCHAR))
               AS content
    FROM marked GROUP BY 1
)
SELECT * EXCLUDE (content),
       row_count / avg(row_count) OVER (ORDER BY load_at ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
           AS volume_ratio,
       coalesce(content = lag(content) OVER (ORDER BY load_at), false) AS is_rerun
FROM loads
