SELECT * FROM ${agg_weekly_product_sales on accepted_rows}
