SELECT coalesce(a.week_start, b.week_start) AS week_start, coalesce(a.product_id, b.product_id) AS product_id,
    CASE WHEN a.order_count IS NULL THEN 'added' WHEN b.order_count IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    a.total_revenue AS old_revenue, b.total_revenue AS new_revenue,
    a.total_quantity AS old_quantity, b.total_quantity AS new_quantity,
    a.is_top_seller AS old_is_top_seller, b.is_top_seller AS new_is_top_seller
FROM ${agg_weekly_product_sales on starting_rows} a
FULL JOIN ${agg_weekly_product_sales on merged_rows} b
    ON a.week_start IS NOT DISTINCT FROM b.week_start AND a.product_id IS NOT DISTINCT FROM b.product_id
WHERE old_revenue IS DISTINCT FROM new_revenue OR old_quantity IS DISTINCT FROM new_quantity
    OR old_is_top_seller IS DISTINCT FROM new_is_top_seller
