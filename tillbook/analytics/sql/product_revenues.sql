revenues AS (
    SELECT product_id, category, sum(line_total) AS revenue
    FROM sales JOIN products USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY ALL
),
revenue_curve AS (
    SELECT *, sum(revenue) OVER (ORDER BY revenue DESC) AS running_revenue,
           sum(revenue) OVER () AS total_revenue
    FROM (SELECT product_id, sum(cent_price * quantity)::DECIMAL(38, 4) AS revenue
          FROM sales SEMI JOIN products USING (product_id)
          WHERE quantity <> 0
          GROUP BY 1)
)
