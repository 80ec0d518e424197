-- uses: deliveries/parsed_files
-- uses: plans/daily_runs
SELECT invoice_id, product_id, quantity, line_total, c.price,
       CASE WHEN sign(line_total) * sign(quantity) = 1
             AND abs(line_total) <= p.price::DECIMAL(38, 4) * abs(quantity)
            THEN 'valid' ELSE 'invalid' END AS price_flag
FROM daily_charges c LEFT JOIN daily_products p USING (run_date, product_id)
WHERE run_date = (SELECT max(run_date) FROM runs WHERE status = 'published')
