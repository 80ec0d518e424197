-- uses: cleaning/clean_tables
WITH sold AS (
    SELECT category, date_trunc('month', invoice_date)::DATE AS sale_month, product_id,
           sum(quantity)::DOUBLE AS units, sum(line_total) AS revenue, revenue::DOUBLE / units AS paid
    FROM sales JOIN products USING (product_id)
    WHERE price_flag = 'valid' AND quantity > 0 AND category IS NOT NULL
    GROUP BY 1, 2, 3
),
numbered AS (SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY sale_month) AS n FROM sold),
links AS (
    SELECT a.category, a.sale_month, count(b.product_id) AS matched_products,
           sum(a.revenue) AS revenue,
           coalesce(sqrt(sum(a.paid * b.units) / sum(b.paid * b.units)
                         * sum(a.paid * a.units) FILTER (b.units > 0) / sum(b.paid * a.units)),
                    1) AS link
    FROM numbered a LEFT JOIN numbered b ON a.product_id = b.product_id AND a.n = b.n + 1
    GROUP BY 1, 2
)
SELECT *, 100 * product(link) OVER (PARTITION BY category ORDER BY sale_month) AS price_index,
       100 * revenue::DOUBLE / price_index AS real_revenue
FROM links
