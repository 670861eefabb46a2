SELECT product_id, product_name, sum(quantity)::BIGINT AS total_quantity
FROM ${fct_order_item}
GROUP BY ALL
