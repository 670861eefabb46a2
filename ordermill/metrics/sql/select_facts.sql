SELECT order_id, line_number, product_id, product_name, week_start, order_date, customer_name,
    has_valid_contact, quantity, unit_price, line_total,
    (SELECT max(order_total) FROM ${fct_order} header WHERE header.order_id = line.order_id) AS order_total
FROM ${fct_order_item} line LEFT JOIN ${dim_customer} USING (customer_id)
