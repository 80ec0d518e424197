-- uses: cleaning/clean_tables
-- uses: analytics/product_revenues
SELECT product_id, revenue, category, mark::DOUBLE AS percentile, revenue >= mark AS reaches
FROM revenues
JOIN (SELECT category, round(quantile_cont(revenue::DECIMAL(38, 8), 0.9), 5) AS mark
      FROM revenues GROUP BY 1) USING (category)
