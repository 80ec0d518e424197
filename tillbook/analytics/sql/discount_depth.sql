-- uses: cleaning/clean_tables
WITH valued AS (
    SELECT date_trunc('month', invoice_date)::DATE AS sale_month, category, line_total,
           products.list_price::DECIMAL(38, 4) * quantity AS at_list
    FROM sales JOIN products USING (product_id)
    WHERE quantity > 0 AND line_total >= 0 AND products.list_price > 0
)
SELECT sale_month, category, count(*) AS sale_count,
       count(*) FILTER (line_total < at_list) AS discounted_sales,
       sum(at_list) AS list_value,
       sum(greatest(at_list - line_total, 0)) AS discount_total,
       sum(greatest(line_total - at_list, 0)) AS overcharge_total,
       discount_total::DOUBLE / list_value AS discount_rate
FROM valued
GROUP BY 1, 2
