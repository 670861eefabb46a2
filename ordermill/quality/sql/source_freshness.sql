SELECT *,
    floor((epoch_us(TIMESTAMPTZ '2026-06-17 06:00:00+00') - epoch_us(latest_at)) / 1e6)::BIGINT AS age_seconds,
    CASE WHEN age_seconds <= 86400 THEN 'pass' WHEN age_seconds <= 172800 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT 'order_feed' AS source, max(_loaded_at) AS latest_at FROM order_feed
    UNION ALL SELECT 'landing_files', max(arrived_at) FROM landing_files
    UNION ALL SELECT 'extract_downloads', max(run_at) FROM extract_downloads
)
