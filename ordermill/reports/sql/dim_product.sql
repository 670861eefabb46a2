SELECT product_id, max(product_name) AS product_name, count(DISTINCT product_name) AS name_count,
    min(order_date) AS first_sold, max(order_date) AS last_sold
FROM ${fct_order_item}
WHERE product_id IS NOT NULL
GROUP BY product_id
