SELECT customer_id, customer_name, customer_phone, customer_email, order_id, order_date, order_total,
    order_items, _loaded_at
FROM ${parsed_rows on feed_rows}
QUALIFY _loaded_at = min(_loaded_at) OVER (PARTITION BY order_id, _source_row_hash)
