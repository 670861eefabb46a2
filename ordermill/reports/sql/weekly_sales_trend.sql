SELECT week_start, product_id, total_revenue,
    total_revenue - lag(total_revenue) OVER weeks AS revenue_change,
    sum(total_revenue) OVER (weeks RANGE INTERVAL 21 DAY PRECEDING) AS trailing_revenue,
    sum(total_revenue) OVER weeks AS cumulative_revenue
FROM ${fill_week_gaps}
WINDOW weeks AS (PARTITION BY product_id ORDER BY week_start)
