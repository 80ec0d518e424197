WITH lines AS (
    SELECT invoice_date, sum(coalesce(quantity, 0)) AS quantity,
           load_at::DATE - invoice_date > 7 AS late
    FROM purchase_loads
    WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY invoice_id, product_id, invoice_date, load_at
    QUALIFY load_at = min(load_at) OVER (PARTITION BY invoice_id, product_id, invoice_date)
)
SELECT invoice_date, count(*) FILTER (NOT late) AS line_count,
       coalesce(sum(quantity) FILTER (NOT late), 0)::BIGINT AS units,
       count(*) FILTER (late) AS late_lines,
       coalesce(sum(quantity) FILTER (late), 0)::BIGINT AS late_units
FROM lines
GROUP BY 1
