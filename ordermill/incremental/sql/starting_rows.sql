SELECT COLUMNS('^(customer_|order_|_loaded_at)') FROM ${merge_steps} WHERE NOT is_feed
