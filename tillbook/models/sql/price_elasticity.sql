-- uses: cleaning/clean_tables
SELECT category, count(*) AS line_count,
       CASE WHEN max(x) - min(x) >= 0.01 THEN regr_slope(y, x) END AS elasticity,
       CASE WHEN max(x) - min(x) >= 0.01 THEN regr_intercept(y, x) END AS intercept
FROM (SELECT category, ln(line_total::DOUBLE / quantity / list_price) AS x, ln(quantity) AS y
      FROM charges JOIN products USING (product_id)
      WHERE quantity > 0 AND category IS NOT NULL AND list_price > 0
        AND list_price::DECIMAL(38, 4) * quantity BETWEEN line_total AND 10 * line_total)
GROUP BY 1
