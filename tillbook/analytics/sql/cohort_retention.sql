-- uses: cleaning/clean_tables
-- uses: analytics/cohorts
SELECT invoice_month, active_customers, retention
FROM cohorts
WHERE cohort_month = DATE '2014-12-01'
