SELECT * FROM ${downloaded_rows} WHERE _loaded_at = (SELECT max(raw_loaded_at) FROM ${load_run_outcomes})
