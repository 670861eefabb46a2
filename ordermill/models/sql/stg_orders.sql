SELECT order_id, customer_id, order_date, order_total, item_count, _source_row_hash, _loaded_at
FROM ${typed_rows}
