SELECT count(*) AS row_count, count(quantity) AS quantity_values,
       count(line_total) AS amount_values,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(line_total), 0) AS total_amount
FROM raw_invoice_items
