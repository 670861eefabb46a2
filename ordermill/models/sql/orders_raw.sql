SELECT customer_id, customer_name, customer_phone, customer_email, order_id, order_date, order_total,
    items_kind, item_count, _source_row_hash, _loaded_at
FROM ${parsed_rows}
