SELECT records.* EXCLUDE (download_id), run_at AS _loaded_at
FROM ${read_extract_files} records JOIN extract_downloads USING (download_id)
