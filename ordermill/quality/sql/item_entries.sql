-- One row per key of each line that is an object, and one with a null key for each other line.
WITH elements AS (
    SELECT order_id, unnest(lines) AS line, unnest(items) AS item FROM ${typed_rows}
), entries AS (
    SELECT order_id, line, entry.key AS item_key, entry.value FROM elements, json_each(item) entry
    WHERE json_type(item) = 'OBJECT'
    UNION ALL
    SELECT order_id, line, NULL, item FROM elements WHERE json_type(item) != 'OBJECT'
)
SELECT *, regexp_replace(lower(json_type(value)), 'u?bigint|double', 'number')
    .replace('varchar', 'string') AS json_type
FROM entries
