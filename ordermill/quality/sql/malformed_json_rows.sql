SELECT order_id, customer_id, order_items AS order_items_raw, _source_row_hash
FROM ${parsed_rows}
WHERE items_kind = 'malformed'
