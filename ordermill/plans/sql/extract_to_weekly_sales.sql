SELECT * FROM ${agg_weekly_product_sales on last_snapshot_rows}
