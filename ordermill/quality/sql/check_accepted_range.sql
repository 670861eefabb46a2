SELECT 'stg_orders' AS relation, 'order_total' AS column_name, order_id, NULL::BIGINT AS line_number,
    order_total::DECIMAL(38, 2) AS bad_value
FROM ${stg_orders} WHERE order_total < 0
UNION ALL
SELECT 'stg_order_items', 'quantity', order_id, line_number, quantity
FROM ${stg_order_items} WHERE quantity <= 0
UNION ALL
SELECT 'stg_order_items', 'unit_price', order_id, line_number, unit_price
FROM ${stg_order_items} WHERE unit_price < 0
