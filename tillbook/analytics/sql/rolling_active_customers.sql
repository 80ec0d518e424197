-- uses: cleaning/clean_tables
WITH visits AS (SELECT DISTINCT customer_id, invoice_date AS visit FROM purchases),
last_visits AS (
    SELECT invoice_date, customer_id, invoice_date - max(visit) AS days_ago
    FROM (SELECT DISTINCT invoice_date FROM purchases) JOIN visits ON visit <= invoice_date
    GROUP BY 1, 2
)
SELECT invoice_date,
       count(*) FILTER (days_ago < 1) AS active_1d,
       count(*) FILTER (days_ago < 7) AS active_7d,
       count(*) FILTER (days_ago < 28) AS active_28d,
       count(*) AS customers_so_far
FROM last_visits
GROUP BY 1
