SELECT DISTINCT ON (trim(order_id, ' ')) COLUMNS('^(customer_|order_|_loaded_at)')
FROM (
    SELECT * FROM ${parsed_rows on extract_and_feed_rows}
    UNION ALL BY NAME
    SELECT * FROM ${accepted_records}
)
WHERE trim(order_id, ' ') != ''
ORDER BY _loaded_at DESC, _source_row_hash DESC
