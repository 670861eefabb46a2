WITH days AS (
    FROM ${rows_by_recency} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY recency = min(recency) OVER (PARTITION BY customer_id, order_date)
), changes AS (
    FROM days
    QUALIFY [customer_name, phone, email] IS DISTINCT FROM
        lag([customer_name, phone, email]) OVER (PARTITION BY customer_id ORDER BY order_date)
)
SELECT customer_id, row_number() OVER versions AS version_number, customer_name,
    phone AS customer_phone, email AS customer_email, is_valid_phone OR is_valid_email AS has_valid_contact,
    order_date AS valid_from, lead(order_date) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY customer_id ORDER BY order_date)
