SELECT * FROM ${agg_weekly_product_sales on newest_feed_rows}
