-- uses: cleaning/clean_tables
-- uses: drilldowns/months
SELECT *, (SELECT sum(line_total) FROM months o WHERE o.year = m.year) AS year_total FROM months m
