SELECT order_id, line.line_number, item_key AS field, json_type, value ->> '$' AS raw_value
FROM ${item_entries}
WHERE json_type != 'null'
    AND (item_key = 'quantity' AND line.quantity IS NULL OR item_key = 'price' AND line.unit_price IS NULL)
