SELECT order_id, customer_id, order_date, order_total, NULL::BIGINT AS line_item_count
FROM ${stg_orders} ANTI JOIN ${stg_order_items} USING (order_id)
