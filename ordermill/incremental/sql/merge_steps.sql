-- The row that counts for each order in the extract and in each run, with the hash that it meets.
WITH sent AS (
    SELECT false AS is_feed, * FROM ${parsed_rows}
    UNION ALL
    SELECT true, * FROM ${parsed_rows on feed_rows}
), counted AS (
    SELECT DISTINCT ON (id, is_feed, _loaded_at) trim(order_id, ' ') AS id, *
    FROM sent WHERE id != '' ORDER BY _source_row_hash DESC
)
SELECT *, lag(_source_row_hash) OVER (PARTITION BY id ORDER BY is_feed, _loaded_at) AS stored_hash
FROM counted
