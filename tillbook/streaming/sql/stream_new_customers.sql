SELECT first_date, count(*) AS new_customers,
       sum(count(*)) OVER (ORDER BY first_date)::BIGINT AS new_customers_cum
FROM (SELECT customer_id, min(invoice_date) AS first_date
      FROM purchase_loads ANTI JOIN raw_purchases USING (customer_id)
      WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
      GROUP BY 1)
GROUP BY 1
