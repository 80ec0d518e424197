-- uses: cleaning/clean_tables
-- uses: warehouse/loaded_tables
WITH versions AS (
    SELECT *, lag(quantity) OVER w AS old_quantity, lag(line_total) OVER w AS old_total,
           coalesce(lead(load_at) OVER w, TIMESTAMP 'infinity') AS replaced_at
    FROM (SELECT * FROM sent_charges UNION ALL SELECT *, TIMESTAMP '-infinity' FROM charges)
    WINDOW w AS (PARTITION BY invoice_id, product_id ORDER BY load_at)
)
SELECT moment AS load_at,
       count(*) FILTER (v.load_at = moment AND old_total IS NULL) AS inserted,
       count(*) FILTER (v.load_at = moment
                        AND (old_total <> line_total OR old_quantity <> quantity)) AS updated,
       count(*) FILTER (v.load_at = moment
                        AND old_total = line_total AND old_quantity = quantity) AS unchanged,
       count(line_total) AS target_rows, coalesce(sum(line_total), 0) AS target_total
FROM (SELECT DISTINCT load_at AS moment FROM invoice_item_loads)
LEFT JOIN versions v ON v.load_at <= moment AND moment < replaced_at
GROUP BY moment
