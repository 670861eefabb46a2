SELECT order_id, _source_row_hash, 'order_id' AS column_name, NULL::TEXT AS raw_value
FROM ${typed_rows} WHERE order_id IS NULL
UNION ALL
SELECT order_id, _source_row_hash, 'customer_id', NULL FROM ${typed_rows} WHERE customer_id IS NULL
UNION ALL
SELECT order_id, _source_row_hash, 'order_date', date_text FROM ${typed_rows} WHERE order_date IS NULL
UNION ALL
SELECT order_id, _source_row_hash, 'order_total', total_text FROM ${typed_rows} WHERE order_total IS NULL
UNION ALL
SELECT order_id, _source_row_hash, 'order_items', items_text
FROM ${typed_rows} WHERE items_kind IN ('absent', 'malformed')
