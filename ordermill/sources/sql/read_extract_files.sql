SELECT download_id,
    fields[list_position(names, 'customer_id')] AS customer_id,
    fields[list_position(names, 'customer_name')] AS customer_name,
    fields[list_position(names, 'customer_phone')] AS customer_phone,
    fields[list_position(names, 'customer_email')] AS customer_email,
    fields[list_position(names, 'order_id')] AS order_id,
    fields[list_position(names, 'order_date')] AS order_date,
    fields[list_position(names, 'order_total')] AS order_total,
    fields[list_position(names, 'order_items')] AS order_items
FROM ${judged_downloads} JOIN ${csv_records} ON origin = 'download' AND id = download_id
WHERE defect IS NULL AND place > 1
