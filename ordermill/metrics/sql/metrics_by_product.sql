SELECT product_id, sum(line_total) AS total_revenue, sum(quantity)::BIGINT AS total_quantity,
    count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count
FROM ${fct_order_item}
GROUP BY ALL
