SELECT DISTINCT ON (id) COLUMNS('^(customer_|order_|_loaded_at)') FROM ${merge_steps}
WHERE _source_row_hash IS DISTINCT FROM stored_hash
ORDER BY is_feed DESC, _loaded_at DESC
