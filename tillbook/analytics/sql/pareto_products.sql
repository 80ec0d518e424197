-- uses: cleaning/clean_tables
-- uses: analytics/product_revenues
SELECT product_id
FROM revenue_curve
WHERE total_revenue <> 0 AND sign(total_revenue) * (10 * running_revenue - 7 * total_revenue) <= 0
