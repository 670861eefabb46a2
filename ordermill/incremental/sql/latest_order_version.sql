SELECT DISTINCT ON (order_id) * FROM ${stg_orders on history_rows} ORDER BY _loaded_at DESC, _source_row_hash DESC
