WITH runs AS (
    SELECT _loaded_at, count(*) AS row_count, list(DISTINCT _source_row_hash) AS hashes,
        count(DISTINCT _source_row_hash) FILTER (_loaded_at = first_at) AS hashes_first_seen
    FROM (SELECT *, min(_loaded_at) OVER (PARTITION BY _source_row_hash) AS first_at
          FROM ${parsed_rows on feed_rows})
    GROUP BY ALL
)
SELECT _loaded_at, row_count, len(hashes) AS distinct_hashes,
    row_count - lag(row_count) OVER (ORDER BY _loaded_at) AS row_count_change,
    len(hashes) - len(list_intersect(hashes, earlier)) AS hashes_added,
    len(earlier) - len(list_intersect(hashes, earlier)) AS hashes_dropped,
    hashes_first_seen
FROM (SELECT *, lag(hashes, 1, []) OVER (ORDER BY _loaded_at) AS earlier FROM runs)
