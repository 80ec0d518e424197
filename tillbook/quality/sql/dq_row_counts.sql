SELECT *, row_count = 0 AS is_empty
FROM (SELECT 'customers' AS table_name, count(*) AS row_count FROM raw_customers
      UNION ALL SELECT 'products', count(*) FROM raw_products
      UNION ALL SELECT 'purchases', count(*) FROM raw_purchases
      UNION ALL SELECT 'invoices', count(*) FROM raw_invoice_items)
