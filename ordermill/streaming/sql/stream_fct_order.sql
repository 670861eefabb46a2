SELECT * FROM ${fct_order on newest_feed_rows}
