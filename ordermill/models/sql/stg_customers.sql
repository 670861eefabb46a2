SELECT customer_id, customer_name, phone AS customer_phone, email AS customer_email,
    is_valid_phone, is_valid_email
FROM ${rows_by_recency}
WHERE recency = 1
