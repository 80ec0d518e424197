-- uses: cleaning/clean_tables
-- reads: analytics/top_customers_by_avg_check
-- reads: analytics/top_buyers_in_month
-- reads: analytics/month_share_of_year
-- reads: analytics/cumulative_new_customers
-- reads: analytics/year_over_year_by_month
-- reads: analytics/top_decile_products
SELECT 'clean_customers' AS output_name, count(*) AS row_count, NULL::DOUBLE AS total FROM customers
UNION ALL SELECT 'clean_products', count(*), NULL FROM products
UNION ALL SELECT 'clean_purchases', count(*), coalesce(sum(quantity), 0) FROM purchases
UNION ALL SELECT 'clean_invoices', count(*), coalesce(sum(line_total), 0) FROM invoices
UNION ALL SELECT 'top_customers_by_avg_check', count(*), coalesce(sum(avg_check), 0)
FROM top_customers_by_avg_check
UNION ALL SELECT 'top_buyers_in_month', count(*), coalesce(sum(quantity), 0)
FROM top_buyers_in_month
UNION ALL SELECT 'month_share_of_year', count(*), coalesce(sum(line_total), 0)
FROM month_share_of_year
UNION ALL SELECT 'cumulative_new_customers', count(*), coalesce(sum(new_customers), 0)
FROM cumulative_new_customers
UNION ALL SELECT 'year_over_year_by_month', count(*), coalesce(sum(target_total), 0)
FROM year_over_year_by_month
UNION ALL SELECT 'top_decile_products', count(*), coalesce(sum(line_total), 0)
FROM top_decile_products
