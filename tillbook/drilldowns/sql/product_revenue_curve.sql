-- uses: cleaning/clean_tables
-- uses: analytics/product_revenues
SELECT * FROM revenue_curve
