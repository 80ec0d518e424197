-- uses: cleaning/clean_tables
WITH sold AS (
    SELECT category, product_id,
           coalesce(sum(quantity) FILTER (year(invoice_date) = 2014), 0)::DOUBLE AS q0,
           coalesce(sum(quantity) FILTER (year(invoice_date) = 2015), 0)::DOUBLE AS q1,
           coalesce(sum(line_total) FILTER (year(invoice_date) = 2014), 0) AS r0,
           coalesce(sum(line_total) FILTER (year(invoice_date) = 2015), 0) AS r1,
           q0 > 0 AND q1 > 0 AS comparable
    FROM sales LEFT JOIN products USING (product_id)
    WHERE year(invoice_date) IN (2014, 2015)
    GROUP BY 1, 2
),
steps AS (
    SELECT category, sum(r0)::DOUBLE AS before, before * (sum(q1) / sum(q0)) AS at_new_volume,
           sum(r0::DOUBLE * (q1 / q0)) AS at_new_mix, sum(r1)::DOUBLE AS at_new_prices
    FROM sold WHERE comparable
    GROUP BY 1
)
SELECT sold.category, sum(r0) AS base_total,
       coalesce(max(at_new_volume - before), 0) AS volume_effect,
       coalesce(max(at_new_mix - at_new_volume), 0) AS mix_effect,
       coalesce(max(at_new_prices - at_new_mix), 0) AS price_effect,
       coalesce(sum(r1 - r0) FILTER (NOT comparable), 0) AS range_effect,
       sum(r1) AS target_total
FROM sold LEFT JOIN steps ON sold.category IS NOT DISTINCT FROM steps.category
GROUP BY 1
