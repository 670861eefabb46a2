SELECT sum(line_total) AS total_revenue, sum(quantity)::BIGINT AS total_quantity, count(*) AS line_count,
    (SELECT count(order_id) FROM ${fct_order}) AS order_count,
    (SELECT count(customer_id) FROM ${dim_customer}) AS customer_count
FROM ${fct_order_item}
