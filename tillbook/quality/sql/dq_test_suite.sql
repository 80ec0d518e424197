WITH results(table_name, column_name, test_kind, violations) AS (
    SELECT 'raw_customers', 'customer_id', 'not_null', count(*)
    FROM raw_customers WHERE customer_id IS NULL
    UNION ALL SELECT 'raw_products', 'product_id', 'not_null', count(*)
    FROM raw_products WHERE product_id IS NULL
    UNION ALL SELECT 'raw_purchases', 'invoice_id', 'not_null', count(*)
    FROM raw_purchases WHERE invoice_id IS NULL
    UNION ALL SELECT 'raw_purchases', 'product_id', 'not_null', count(*)
    FROM raw_purchases WHERE product_id IS NULL
    UNION ALL SELECT 'raw_purchases', 'customer_id', 'not_null', count(*)
    FROM raw_purchases WHERE customer_id IS NULL
    UNION ALL SELECT 'raw_purchases', 'invoice_date', 'not_null', count(*)
    FROM raw_purchases WHERE invoice_date IS NULL
    UNION ALL SELECT 'raw_invoice_items', 'invoice_id', 'not_null', count(*)
    FROM raw_invoice_items WHERE invoice_id IS NULL
    UNION ALL SELECT 'raw_invoice_items', 'product_id', 'not_null', count(*)
    FROM raw_invoice_items WHERE product_id IS NULL
    UNION ALL SELECT 'raw_customers', 'customer_id', 'unique', count(*)
    FROM raw_customers a
    SEMI JOIN raw_customers b ON a.customer_id = b.customer_id AND a.row_no <> b.row_no
    UNION ALL SELECT 'raw_products', 'product_id', 'unique', count(*)
    FROM raw_products a
    SEMI JOIN raw_products b ON a.product_id = b.product_id AND a.row_no <> b.row_no
    UNION ALL SELECT 'raw_customers', 'customer_type', 'accepted_values', count(*)
    FROM raw_customers WHERE customer_type NOT IN ('private', 'wholesaler')
    UNION ALL SELECT 'raw_purchases', 'customer_id', 'relationship', count(customer_id)
    FROM raw_purchases ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'raw_purchases', 'product_id', 'relationship', count(product_id)
    FROM raw_purchases ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'raw_invoice_items', 'product_id', 'relationship', count(product_id)
    FROM raw_invoice_items ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'raw_products', 'price', 'custom', count(*)
    FROM raw_products WHERE NOT price > 0
    UNION ALL SELECT 'raw_invoice_items', 'line_total', 'custom', count(*)
    FROM raw_invoice_items
    WHERE (line_total < 0 AND quantity > 0) OR (line_total > 0 AND quantity < 0)
)
SELECT *, violations = 0 AS passed FROM results
