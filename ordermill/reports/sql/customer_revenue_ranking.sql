SELECT *, rank() OVER richest AS revenue_rank, sum(total_revenue) OVER richest AS cumulative_revenue
FROM (
    SELECT customer_id, customer_name,
        (SELECT ifnull(sum(line_total), 0) FROM ${fct_order_item} WHERE customer_id = c.customer_id)
            AS total_revenue,
        (SELECT count(order_id) FROM ${fct_order} WHERE customer_id = c.customer_id) AS order_count
    FROM ${dim_customer} c
    WHERE customer_id IS NOT NULL
)
WINDOW richest AS (ORDER BY total_revenue DESC)
