-- uses: cleaning/clean_tables
-- uses: drilldowns/months
SELECT *, (SELECT sum(line_total) FROM months o WHERE o.year = m.year AND o.month <= m.month)
              AS year_to_date
FROM months m
