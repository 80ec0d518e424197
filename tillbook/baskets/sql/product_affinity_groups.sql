-- uses: baskets/basket_contents
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other
    FROM pairs
    WHERE 10 * pair_baskets >= baskets_a + baskets_b - pair_baskets
),
reached(product_id, other) AS (
    SELECT product_id, product_id FROM popularity
    UNION
    SELECT r.product_id, l.other FROM reached r JOIN links l ON r.other = l.product_id
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.product_id = reached.product_id) AS link_count
FROM reached
GROUP BY product_id
