-- uses: cleaning/clean_tables
-- uses: drilldowns/months
SELECT *, 0::DECIMAL(38, 4) AS other_years
FROM (PIVOT (SELECT month, 'y' || year AS year, line_total FROM months)
      ON year USING coalesce(sum(line_total), 0) GROUP BY month)
