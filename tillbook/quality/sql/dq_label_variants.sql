-- uses: cleaning/clean_tables
SELECT *, first_value(label) OVER (
              PARTITION BY column_name,
                           trim(regexp_replace(lower(label), '[ \t\r\n]+', ' ', 'g'), ' ')
              ORDER BY row_count DESC, label) AS usual_label
FROM (SELECT 'customer_type' AS column_name, customer_type AS label, count(*) AS row_count
      FROM customers GROUP BY 2
      UNION ALL
      SELECT 'category', category, count(*) FROM products GROUP BY 2)
QUALIFY label <> usual_label
