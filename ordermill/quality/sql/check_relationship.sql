SELECT order_id, customer_id, _loaded_at
FROM ${stg_orders on feed_rows} ANTI JOIN ${dim_customer} USING (customer_id)
WHERE customer_id IS NOT NULL
