SELECT * EXCLUDE (items_kind) FROM ${orders_raw on last_snapshot_rows}
