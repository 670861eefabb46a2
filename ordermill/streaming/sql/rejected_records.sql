SELECT file_id, file_path,
    CASE width WHEN 0 THEN 'broken_quoting' WHEN 8 THEN 'malformed_json'
               ELSE 'wrong_field_count' END AS rejection,
    record
FROM ${parsed_rows on landed_rows}
WHERE width != 8 OR items_kind = 'malformed'
