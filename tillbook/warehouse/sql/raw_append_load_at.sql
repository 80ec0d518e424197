SELECT source_name, load_at, count(*) AS row_count,
       sum(count(*)) OVER (PARTITION BY source_name ORDER BY load_at)::BIGINT AS rows_so_far
FROM (SELECT 'customer_loads' AS source_name, load_at FROM customer_loads
      UNION ALL SELECT 'product_loads', load_at FROM product_loads
      UNION ALL SELECT 'purchase_loads', load_at FROM purchase_loads
      UNION ALL SELECT 'invoice_item_loads', load_at FROM invoice_item_loads)
GROUP BY 1, 2
