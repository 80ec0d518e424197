-- uses: cleaning/clean_tables
-- uses: analytics/cohorts
SELECT cohort_month, invoice_month,
       date_diff('month', cohort_month, invoice_month)::INT AS months_since,
       active_customers, cohort_size, retention
FROM cohorts
