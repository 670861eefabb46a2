-- Every line, order and customer once, with its customer's dimensions.
SELECT mixed.*, customer_name, has_valid_contact
FROM (
    SELECT 'line' AS grain, customer_id, line_total, quantity FROM ${fct_order_item}
    UNION ALL BY NAME
    SELECT 'order' AS grain, customer_id, order_id FROM ${fct_order}
    UNION ALL BY NAME
    SELECT 'customer' AS grain, customer_id FROM ${dim_customer} WHERE customer_id IS NOT NULL
) mixed
LEFT JOIN ${dim_customer} USING (customer_id)
