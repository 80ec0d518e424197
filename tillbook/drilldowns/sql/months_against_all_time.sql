-- uses: cleaning/clean_tables
-- uses: drilldowns/months
SELECT *, (SELECT max(line_total) FROM months) AS best_month,
       (SELECT sum(line_total) FROM sales) AS all_time
FROM months
