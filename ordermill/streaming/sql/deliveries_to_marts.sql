WITH weeks AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start, count(*) AS order_count,
        count(*) FILTER (has_total_mismatch) AS mismatched_orders,
        count(DISTINCT customer_id) FILTER (has_valid_contact) AS reachable_customers
    FROM ${fct_order on delivered_rows} LEFT JOIN ${dim_customer on delivered_rows} USING (customer_id)
    GROUP BY ALL
), sales AS (
    SELECT week_start, sum(line_item_count)::BIGINT AS line_count, sum(total_revenue) AS total_revenue,
        min(product_id) FILTER (is_top_seller) AS top_product_id
    FROM ${agg_weekly_product_sales on delivered_rows}
    GROUP BY ALL
)
SELECT weeks.*, coalesce(line_count, 0) AS line_count, total_revenue, top_product_id
FROM weeks LEFT JOIN sales ON weeks.week_start IS NOT DISTINCT FROM sales.week_start
