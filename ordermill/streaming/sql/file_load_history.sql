SELECT file_id, file_path,
    coalesce(passed_over, CASE WHEN records = 0 THEN 'empty' WHEN rows_loaded = 0 THEN 'failed'
                               WHEN rows_loaded < records THEN 'partial' ELSE 'loaded' END) AS status,
    rows_loaded, records - rows_loaded AS rows_rejected
FROM (
    SELECT *, (SELECT count(*) FROM ${landed_rows} WHERE file_id = arrival.file_id) AS records,
        (SELECT count(*) FROM ${accepted_records} WHERE file_id = arrival.file_id) AS rows_loaded
    FROM ${marked_arrivals} arrival
)
