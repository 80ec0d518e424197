-- uses: baskets/basket_contents
WITH RECURSIVE bar AS (
    SELECT count(DISTINCT invoice_id) AS n, greatest(10, (2 * n + 999) // 1000) AS needed
    FROM contents
),
frequent AS (
    SELECT invoice_id, product_id, baskets
    FROM contents JOIN popularity USING (product_id)
    WHERE baskets >= (SELECT needed FROM bar)
),
grown(invoice_id, ids, baskets) AS (
    SELECT invoice_id, [product_id], baskets FROM frequent
    UNION ALL
    SELECT invoice_id, list_append(ids, product_id),
           count(*) OVER (PARTITION BY ids, product_id) AS together
    FROM grown JOIN frequent USING (invoice_id)
    WHERE product_id > ids[-1]
    QUALIFY together >= (SELECT needed FROM bar)
)
SELECT DISTINCT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size,
       baskets AS basket_count, baskets / (SELECT n FROM bar) AS support
FROM grown
WHERE len(ids) >= 2
