SELECT file_id, file_path, arrived_at,
    CASE WHEN NOT regexp_full_match(file_path, '.*orders_.*[.]csv') THEN 'ignored'
         WHEN row_number() OVER (PARTITION BY file_path ORDER BY arrived_at, file_id) > 1 THEN 'skipped'
    END AS passed_over
FROM landing_files
