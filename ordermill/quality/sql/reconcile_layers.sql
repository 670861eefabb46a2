SELECT *, header_revenue - line_revenue AS header_minus_line,
    header_revenue = line_revenue AND line_revenue = weekly_revenue AS all_equal
FROM (
    SELECT
        (SELECT ifnull(sum(order_total), 0) FROM ${fct_order}) AS header_revenue,
        (SELECT ifnull(sum(line_total), 0) FROM ${fct_order_item}) AS line_revenue,
        (SELECT ifnull(sum(total_revenue), 0) FROM ${agg_weekly_product_sales}) AS weekly_revenue
)
