-- uses: deliveries/parsed_files
WITH steps AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run
    FROM verdicts
    WHERE file_name = 'products.csv' AND loadable
    QUALIFY previous_run IS NOT NULL
),
compared AS (
    SELECT DISTINCT s.run_date, product_id, previous_run
    FROM steps s JOIN daily_products p ON p.run_date IN (s.run_date, s.previous_run)
    WHERE product_id IS NOT NULL
)
SELECT c.*,
       CASE WHEN o.product_id IS NULL THEN 'added' WHEN n.product_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       o.price AS old_price, n.price AS new_price
FROM compared c
LEFT JOIN daily_products o ON o.run_date = c.previous_run AND o.product_id = c.product_id
LEFT JOIN daily_products n ON n.run_date = c.run_date AND n.product_id = c.product_id
WHERE change_kind <> 'changed' OR o.item IS DISTINCT FROM n.item
   OR o.category IS DISTINCT FROM n.category OR o.price IS DISTINCT FROM n.price
