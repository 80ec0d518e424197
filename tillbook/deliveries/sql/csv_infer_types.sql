-- uses: deliveries/parsed_files
SELECT run_date, file_name, column_name, column_no,
       CASE WHEN count(text) = 0 OR count(numeral) < count(text) THEN 'string'
            WHEN count(try_cast(numeral AS BIGINT)) FILTER (NOT regexp_matches(numeral, '[.eE]'))
                 < count(text) THEN 'double'
            ELSE 'bigint' END AS inferred_type,
       count(row_no) - count(text) AS null_count
FROM headers
LEFT JOIN (SELECT * FROM cells WHERE NOT too_long) USING (run_date, file_name, column_name)
GROUP BY 1, 2, 3, 4
