SELECT *, is_valid_phone OR is_valid_email AS has_valid_contact FROM ${stg_customers}
