SELECT DISTINCT ON (trim(order_id, ' ')) COLUMNS('^(customer_|order_|_loaded_at)')
FROM ${parsed_rows on feed_rows}
WHERE trim(order_id, ' ') != ''
ORDER BY _loaded_at DESC, _source_row_hash DESC
