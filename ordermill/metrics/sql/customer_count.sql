SELECT product_id, has_valid_contact, count(DISTINCT customer_id) AS customer_count
FROM ${fct_order_item} LEFT JOIN ${dim_customer} USING (customer_id)
GROUP BY ALL
