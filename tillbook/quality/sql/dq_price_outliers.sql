-- uses: cleaning/clean_tables
SELECT invoice_id, product_id, cent_price::DECIMAL(38, 2) AS price, median_price,
       CASE WHEN cent_price > median_price THEN 'high' ELSE 'low' END AS side
FROM invoices
JOIN (SELECT product_id,
             round(median(cent_price::DECIMAL(38, 8)), 3)::DECIMAL(38, 4) AS median_price
      FROM invoices WHERE cent_price > 0 GROUP BY 1) USING (product_id)
WHERE cent_price > 0 AND (cent_price > 5 * median_price OR 5 * cent_price < median_price)
