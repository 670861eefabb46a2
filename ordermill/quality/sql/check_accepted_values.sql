SELECT product_id, count(*) AS n_records
FROM ${stg_order_items}
WHERE product_id NOT IN ('A1', 'B1', 'C1')
GROUP BY ALL
