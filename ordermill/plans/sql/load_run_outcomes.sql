WITH contents AS (
    SELECT _loaded_at AS run_at, count(*) AS records, bool_or(items_kind = 'malformed') AS is_malformed
    FROM ${parsed_rows on downloaded_rows}
    GROUP BY ALL
), runs AS (
    SELECT run_at, records,
        CASE WHEN list_contains(defects, 'fetch_error') THEN 'fetch_error'
             WHEN list_contains(defects, 'bad_csv') THEN 'bad_csv'
             WHEN list_contains(defects, 'missing_columns') THEN 'missing_columns'
             WHEN records IS NULL THEN 'no_rows'
             WHEN is_malformed THEN 'malformed_json'
             ELSE 'loaded' END AS outcome
    FROM (SELECT run_at, list(defect) AS defects FROM ${judged_downloads} GROUP BY ALL)
    LEFT JOIN contents USING (run_at)
)
SELECT run.run_at, run.outcome,
    CASE WHEN run.outcome IN ('malformed_json', 'loaded') THEN run.records END AS staged_rows,
    coalesce(loaded.records, 0) AS raw_rows, loaded.run_at AS raw_loaded_at
FROM runs run
ASOF LEFT JOIN (FROM runs WHERE outcome = 'loaded') loaded ON run.run_at >= loaded.run_at
