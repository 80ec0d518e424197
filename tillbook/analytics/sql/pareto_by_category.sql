-- uses: cleaning/clean_tables
-- uses: analytics/product_revenues
SELECT product_id, category, revenue, revenue_rank,
       running::DOUBLE / nullif(total, 0) AS running_share,
       total <> 0 AND sign(total) * (10 * running - 7 * total) <= 0 AS in_top
FROM (SELECT *, rank() OVER best_first AS revenue_rank, sum(revenue) OVER best_first AS running,
             sum(revenue) OVER (PARTITION BY category) AS total
      FROM revenues
      WINDOW best_first AS (PARTITION BY category ORDER BY revenue DESC))
