SELECT order_id, _loaded_at, feed.customer_id, order_date, version_number, customer_name, customer_email,
    has_valid_contact
FROM ${stg_orders on feed_rows} feed
LEFT JOIN ${customer_history} history
    ON feed.customer_id = history.customer_id AND valid_from <= order_date
    AND order_date < ifnull(valid_to, DATE 'infinity')
