dim_customers AS (
    SELECT * FROM customers
    WHERE customer_id IS NOT NULL AND coalesce(customer_type IN ('private', 'wholesaler'), true)
),
dim_products AS (
    SELECT * FROM products
    WHERE product_id IS NOT NULL
      AND coalesce(length(item), 0) <= 200 AND coalesce(length(category), 0) <= 100
),
src_purchases AS (
    SELECT *
    FROM purchases
    SEMI JOIN dim_customers USING (customer_id)
    SEMI JOIN dim_products USING (product_id)
    WHERE try_cast(quantity AS INT) IS NOT NULL
),
src_invoices AS (
    SELECT invoice_id, product_id, quantity, round(line_total, 2) AS amount, cent_price
    FROM invoices SEMI JOIN dim_products USING (product_id)
    WHERE try_cast(quantity AS INT) IS NOT NULL
      AND abs(amount) < 100000000 AND abs(coalesce(cent_price, 0)) < 100000000
),
spending AS (
    SELECT customer_id, product_id, cent_price * i.quantity AS spend
    FROM src_invoices i JOIN src_purchases USING (invoice_id, product_id)
    WHERE cent_price IS NOT NULL
)
