SELECT * FROM (
    SELECT count(*) AS raw_rows,
        count(*) FILTER (customer_phone LIKE '%"%') AS quoted_phones,
        count(*) FILTER (customer_email != lower(customer_email)) AS mixed_case_emails
    FROM ${extract_rows}
) POSITIONAL JOIN (
    SELECT count(*) FILTER (phone IS NULL OR phone = '') AS empty_phones,
        count(*) FILTER (email IS NULL OR email = '') AS empty_emails,
        count(*) FILTER (lower(phone) IN placeholders) AS placeholder_phones,
        count(*) FILTER (email IN placeholders) AS placeholder_emails
    FROM (SELECT *, ['n/a', 'na', 'none', 'unknown', 'invalid-email'] AS placeholders FROM ${typed_rows})
) POSITIONAL JOIN (
    SELECT count(*) AS customers,
        count(*) FILTER (is_valid_phone) AS valid_phone_customers,
        count(*) FILTER (is_valid_email) AS valid_email_customers,
        count(*) FILTER (NOT has_valid_contact) AS unreachable_customers,
        count(*) FILTER (has_valid_contact IS NULL) AS undetermined_customers
    FROM ${dim_customer}
)
