SELECT order_id, unnest(lines, recursive := true) FROM ${typed_rows}
