SELECT _loaded_at, check_name,
    if(check_name IN ('unknown_product', 'total_mismatch'), 'warn', 'error') AS severity,
    count(*) FILTER (fails) AS failed_rows, count(*) AS run_rows
FROM ${row_defects on feed_rows}
UNPIVOT INCLUDE NULLS (
    fails FOR check_name IN (null_id, bad_date, bad_total, no_lines, bad_line, unknown_product, total_mismatch))
GROUP BY ALL
HAVING failed_rows > 0
