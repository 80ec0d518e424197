-- uses: warehouse/loaded_tables
SELECT days_late, count(*) AS line_count,
       sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS share_arrived
FROM (SELECT (load_at::DATE - invoice_date)::INT AS days_late
      FROM sent_bookings
      QUALIFY row_number() OVER (PARTITION BY invoice_id, product_id
                                 ORDER BY load_at, invoice_date) = 1)
GROUP BY 1
