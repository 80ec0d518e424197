-- uses: cleaning/clean_tables
WITH firsts AS (SELECT customer_id, min(invoice_date) AS first_day FROM purchases GROUP BY 1),
waits AS (
    SELECT CASE WHEN customer_type IN ('private', 'wholesaler') THEN customer_type END AS kind,
           min(invoice_date) FILTER (invoice_date > first_day) AS second_day,
           first_day
    FROM purchases JOIN firsts USING (customer_id) LEFT JOIN customers USING (customer_id)
    GROUP BY customer_id, customer_type, first_day
),
ends AS (
    SELECT kind,
           (coalesce(second_day, (SELECT max(invoice_date) FROM purchases)) - first_day)::INT AS days,
           count(second_day) AS returned, count(*) - count(second_day) AS censored
    FROM waits GROUP BY 1, 2
),
risks AS (
    SELECT a.kind AS customer_type, a.days, a.returned, a.censored,
           sum(b.returned + b.censored)::BIGINT AS at_risk
    FROM ends a JOIN ends b ON a.kind IS NOT DISTINCT FROM b.kind AND b.days >= a.days
    GROUP BY 1, 2, 3, 4
)
SELECT *, 1 - product(1 - returned / at_risk) OVER (PARTITION BY customer_type ORDER BY days)
              AS returned_share
FROM risks
