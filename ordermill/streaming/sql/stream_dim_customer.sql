SELECT * FROM ${dim_customer on extract_and_feed_rows}
