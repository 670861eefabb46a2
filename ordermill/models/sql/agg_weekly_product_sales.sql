SELECT week_start, product_id, max(product_name) AS product_name, sum(line_total) AS total_revenue,
    sum(quantity)::BIGINT AS total_quantity, count(*) AS line_item_count,
    count(DISTINCT order_id) AS order_count,
    rank() OVER week AS revenue_rank, rank() OVER week = 1 AS is_top_seller
FROM ${fct_order_item}
GROUP BY 1, 2
WINDOW week AS (PARTITION BY week_start ORDER BY sum(line_total) DESC NULLS LAST)
