WITH pairs AS (
    SELECT run_at, lag(run_at) OVER (ORDER BY run_at) AS earlier
    FROM ${load_run_outcomes} WHERE outcome = 'loaded' QUALIFY earlier IS NOT NULL
), hashes AS (
    SELECT run_at, order_id, max(_source_row_hash) FILTER (_loaded_at = earlier) AS old_hash,
        max(_source_row_hash) FILTER (_loaded_at = run_at) AS new_hash
    FROM pairs JOIN ${stg_orders on downloaded_rows} ON _loaded_at IN (earlier, run_at)
    WHERE order_id != ''
    GROUP BY ALL
)
SELECT run_at, order_id,
    CASE WHEN old_hash IS NULL THEN 'added' WHEN new_hash IS NULL THEN 'removed' ELSE 'changed' END AS change,
    old_hash, new_hash
FROM hashes
WHERE old_hash IS DISTINCT FROM new_hash
