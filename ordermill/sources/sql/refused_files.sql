SELECT download_id, run_at, url, http_status, defect FROM ${judged_downloads} WHERE defect IS NOT NULL
