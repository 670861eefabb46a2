SELECT order_id, sum(line_total) AS computed_total, count(*) AS line_item_count,
    sum(quantity)::BIGINT AS total_quantity
FROM ${fct_order_item}
GROUP BY ALL
