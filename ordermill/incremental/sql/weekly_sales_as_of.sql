SELECT * FROM ${agg_weekly_product_sales on rows_as_of}
