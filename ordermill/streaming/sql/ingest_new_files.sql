SELECT file_path, customer_id, customer_name, customer_phone, customer_email, order_id, order_date,
    order_total, item_count, _source_row_hash
FROM ${accepted_records}
