SELECT md5(concat(strlen(order_id), ':', order_id, strlen(line_number::TEXT), ':', line_number))
        AS order_item_id,
    order_id, customer_id, order_date, order_date - (isodow(order_date) - 1)::INT AS week_start,
    line_number, product_id, product_name, quantity, unit_price,
    (quantity::DECIMAL(20, 0) * unit_price)::DECIMAL(38, 2) AS line_total
FROM ${stg_order_items} JOIN ${stg_orders} USING (order_id)
