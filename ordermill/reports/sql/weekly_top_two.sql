SELECT week_start, product_id, product_name, total_revenue, revenue_rank,
    total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (PARTITION BY week_start), 0)::DOUBLE
        AS revenue_share
FROM ${agg_weekly_product_sales}
QUALIFY revenue_rank <= 2
