SELECT order_id, line_number, count(*) AS n_records FROM ${stg_order_items} GROUP BY ALL HAVING n_records > 1
