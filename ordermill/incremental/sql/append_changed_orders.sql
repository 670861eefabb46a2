SELECT order_id, customer_id, order_date, order_total, _source_row_hash, _loaded_at
FROM ${parsed_rows on history_rows}
