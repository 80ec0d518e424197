-- uses: baskets/basket_contents
SELECT *, pair_baskets / baskets_a AS confidence_ab, pair_baskets / baskets_b AS confidence_ba,
       pair_baskets * (SELECT count(DISTINCT invoice_id) FROM contents) / (baskets_a * baskets_b)
           AS lift
FROM pairs
