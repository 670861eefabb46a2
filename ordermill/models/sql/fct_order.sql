SELECT order_id, customer_id, order_date, order_total, computed_total, line_item_count, total_quantity,
    order_total <> ifnull(computed_total, 0) AS has_total_mismatch, _source_row_hash, _loaded_at
FROM ${stg_orders} LEFT JOIN ${order_line_totals} USING (order_id)
