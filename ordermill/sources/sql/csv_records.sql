-- Every record of every file, numbered from 1. Fields are null where the quoting is broken.
WITH files AS (
    SELECT 'download' AS origin, download_id AS id, body FROM extract_downloads WHERE http_status < 400
    UNION ALL
    SELECT 'landing', file_id, body FROM landing_files
), split AS (
    SELECT origin, id, list_filter(
        [regexp_replace(line, '\r?\n\z', '') FOR line IN regexp_extract_all(body,
            '(?:"(?:[^"]|"")*(?:"|\z))?[^,\n]*(?:,(?:"(?:[^"]|"")*(?:"|\z))?[^,\n]*)*(?:\n|\z)')],
        lambda line: line != '') AS records
    FROM files
), numbered AS (
    SELECT origin, id, unnest(records) || ',' AS record, generate_subscripts(records, 1) AS place
    FROM split
)
SELECT origin, id, place, record[1:-2] AS text,
    CASE WHEN regexp_full_match(record, '(?:(?:"(?:[^"]|"")*"|[^",][^,]*|),)*') THEN
        [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
         FOR field IN regexp_extract_all(record, '("(?:[^"]|"")*"|[^,]*),', 1)]
    END AS fields
FROM numbered
