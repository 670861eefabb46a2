SELECT customer_name, count(order_id) AS order_count
FROM ${fct_order} LEFT JOIN ${dim_customer} USING (customer_id)
GROUP BY ALL
