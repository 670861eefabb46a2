SELECT DISTINCT ON (_source_row_hash) COLUMNS('^(customer_|order_|_loaded_at)') FROM ${accepted_records}
