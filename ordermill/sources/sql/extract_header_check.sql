SELECT download_id, run_at,
    coalesce(array_to_string(list_sort([n FOR n IN expected IF n NOT IN names]), ','), '')
        AS missing_columns,
    coalesce(array_to_string(list_sort(list_distinct([n FOR n IN names IF n NOT IN expected])), ','), '')
        AS extra_columns,
    len(names) > 0 AND records > 1 AS has_records,
    missing_columns = '' AND has_records AS is_acceptable
FROM ${judged_downloads}
WHERE http_status < 400
