SELECT file_id, file_path, fields[1] AS customer_id, fields[2] AS customer_name,
    fields[3] AS customer_phone, fields[4] AS customer_email, fields[5] AS order_id,
    fields[6] AS order_date, fields[7] AS order_total, fields[8] AS order_items,
    ifnull(len(fields), 0) AS width, text AS record, arrived_at AS _loaded_at
FROM ${marked_arrivals} JOIN ${csv_records} ON origin = 'landing' AND id = file_id
WHERE passed_over IS NULL AND place > 1
