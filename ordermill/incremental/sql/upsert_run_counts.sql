WITH received AS (
    SELECT _loaded_at, count(*) AS rows_received, count(*) - count(id) AS rows_rejected,
        count(id) - count(DISTINCT id) AS rows_superseded
    FROM (SELECT *, nullif(trim(order_id, ' '), '') AS id FROM order_feed)
    GROUP BY ALL
), merged AS (
    SELECT received.*, count(id) FILTER (stored_hash IS NULL) AS inserted,
        count(id) FILTER (stored_hash != _source_row_hash) AS updated,
        count(id) FILTER (stored_hash = _source_row_hash) AS unchanged
    FROM received LEFT JOIN (FROM ${merge_steps} WHERE is_feed) USING (_loaded_at)
    GROUP BY ALL
)
SELECT *,
    (SELECT count(DISTINCT id) FROM ${merge_steps} WHERE NOT is_feed OR _loaded_at <= merged._loaded_at)
        AS orders_after
FROM merged
