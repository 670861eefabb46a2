WITH loads AS (
    SELECT unnest(['before_rebuild', 'after_rebuild']) AS phase, max(raw_loaded_at) AS raw_loaded_at,
        unnest([min(raw_loaded_at), max(raw_loaded_at)]) AS mart_loaded_at
    FROM ${load_run_outcomes}
), hashes AS (
    SELECT _loaded_at, max(_loaded_at) OVER (PARTITION BY _source_row_hash) AS last_seen_at
    FROM ${parsed_rows on downloaded_rows}
    WHERE _loaded_at IN (SELECT mart_loaded_at FROM loads)
)
SELECT phase, raw_loaded_at, mart_loaded_at,
    raw_loaded_at IS NOT DISTINCT FROM mart_loaded_at AS is_current,
    count(_loaded_at) AS mart_rows, count(*) FILTER (last_seen_at < raw_loaded_at) AS untraced_rows
FROM loads LEFT JOIN hashes ON _loaded_at = mart_loaded_at
GROUP BY ALL
