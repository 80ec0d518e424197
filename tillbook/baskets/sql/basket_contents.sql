contents AS (
    SELECT DISTINCT invoice_id, product_id
    FROM raw_purchases
    WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
),
popularity AS (SELECT product_id, count(*) AS baskets FROM contents GROUP BY 1),
pairs AS (
    SELECT product_a, product_b, pair_baskets, a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_baskets
          FROM contents x
          JOIN contents y ON x.invoice_id = y.invoice_id AND x.product_id < y.product_id
          GROUP BY ALL)
    JOIN popularity a ON a.product_id = product_a
    JOIN popularity b ON b.product_id = product_b
    WHERE pair_baskets >= 3
)
