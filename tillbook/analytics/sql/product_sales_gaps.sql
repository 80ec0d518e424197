WITH lines AS (
    SELECT invoice_id, product_id, invoice_date, customer_id, sum(quantity) AS units
    FROM outlet_purchases
    WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL
      AND invoice_date IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY invoice_id, product_id ORDER BY invoice_date DESC, customer_id DESC) = 1
),
sold AS (SELECT product_id, invoice_date, count(*) AS n FROM lines WHERE units > 0 GROUP BY ALL),
shop AS (SELECT invoice_date AS day, sum(n) AS trade FROM sold GROUP BY 1),
pauses AS (
    SELECT product_id, invoice_date + 1 AS gap_start,
           lead(invoice_date) OVER (own ORDER BY invoice_date) AS resumed,
           coalesce(resumed - 1, max(invoice_date) OVER ()) AS gap_end,
           min(invoice_date) OVER own AS first_sale, max(invoice_date) OVER own AS last_sale,
           sum(n) OVER own AS sales, count(*) OVER own AS chances
    FROM sold
    WINDOW own AS (PARTITION BY product_id)
),
weighed AS (
    SELECT *, (SELECT sum(trade) FROM shop WHERE day BETWEEN gap_start AND gap_end) AS idle,
           (SELECT sum(trade) FROM shop WHERE day BETWEEN first_sale AND last_sale) AS life,
           (SELECT 30 * avg(trade) FROM shop) AS head_start
    FROM pauses
    WHERE gap_start <= gap_end
)
SELECT product_id, gap_start, (gap_end - gap_start + 1)::INT AS gap_days,
       resumed IS NULL AS is_open, idle * sales / offered AS missed_sales,
       sales * log10(1 + idle / offered) - log10(chances) AS surprise
FROM (SELECT *, life - if(resumed IS NULL, 0, idle) + head_start AS offered FROM weighed)
WHERE surprise >= 3
