SELECT order_id, customer_id, _source_row_hash,
    CASE WHEN order_id || customer_id || customer_name || phone || email IS NULL THEN 'null_field'
         WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'duplicate_order_id'
         WHEN bad_date THEN 'bad_date'
         WHEN bad_total THEN 'bad_total'
         WHEN no_lines THEN 'no_lines'
         WHEN bad_line THEN 'bad_line' END AS reason
FROM ${row_defects}
QUALIFY reason IS NOT NULL
