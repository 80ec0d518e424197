-- uses: cleaning/clean_tables
-- uses: analytics/product_revenues
SELECT category, product_id, revenue AS line_total, mark::DOUBLE AS perc_90
FROM revenues
JOIN (SELECT category, round(quantile_cont(revenue::DECIMAL(38, 8), 0.9), 5) AS mark
      FROM revenues GROUP BY 1) USING (category)
WHERE revenue >= mark
