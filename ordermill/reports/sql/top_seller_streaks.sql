WITH wins AS (
    SELECT *, week_start - 7 IS DISTINCT FROM lag(week_start) OVER (PARTITION BY product_id ORDER BY week_start)
        AS is_start
    FROM ${agg_weekly_product_sales}
    WHERE is_top_seller AND week_start IS NOT NULL AND product_id IS NOT NULL
)
SELECT product_id, first_week, max(week_start) AS last_week, count(*) AS weeks,
    sum(total_revenue) AS streak_revenue
FROM (SELECT *, max(week_start) FILTER (is_start) OVER (PARTITION BY product_id ORDER BY week_start)
          AS first_week
      FROM wins)
GROUP BY ALL
