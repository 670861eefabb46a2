SELECT customer_id, customer.customer_name, count(*) AS order_rows, sum(order_total) AS header_revenue,
    arg_min(phone, recency) FILTER (sent.is_valid_phone) AS last_valid_phone,
    arg_min(email, recency) FILTER (sent.is_valid_email) AS last_valid_email
FROM ${dim_customer} customer JOIN ${rows_by_recency} sent USING (customer_id)
WHERE NOT has_valid_contact
GROUP BY ALL
