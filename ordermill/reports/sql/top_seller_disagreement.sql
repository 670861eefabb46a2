WITH leaders AS (
    SELECT week_start, product_id, total_revenue, total_quantity, is_top_seller AS leads_revenue,
        total_quantity IS NOT DISTINCT FROM max(total_quantity) OVER (PARTITION BY week_start) AS leads_units
    FROM ${agg_weekly_product_sales}
    QUALIFY leads_revenue OR leads_units
)
SELECT * FROM leaders QUALIFY NOT bool_and(leads_revenue AND leads_units) OVER (PARTITION BY week_start)
