-- Rows as sent, with their hash and parsed items. DuckDB's JSON reader accepts trailing commas,
-- NaN, Infinity and repeated keys, so those are ruled out here.
WITH lenient AS (
    SELECT *,
        CASE WHEN json_valid(order_items) THEN order_items::JSON END AS doc,
        regexp_replace(order_items, '"(?:[^"\\]|\\.)*"|true|false|null', '0', 'g') AS skeleton
    FROM ${extract_rows}
)
SELECT * EXCLUDE (doc, skeleton),
    sha256(array_to_string([coalesce(v, '') FOR v IN [customer_id, customer_name, customer_phone,
        customer_email, order_id, order_date, order_total, order_items]], chr(31))) AS _source_row_hash,
    CASE WHEN coalesce(trim(order_items, ' '), '') = '' THEN 'absent'
         WHEN doc IS NULL OR regexp_matches(skeleton, ',\s*[\]}]|[nN]')
              OR list_bool_or([list_unique(k) < len(k)
                               FOR k IN list_append(json_keys(doc, '$.**'), json_keys(doc))])
             THEN 'malformed'
         WHEN json_type(doc) = 'ARRAY' THEN 'array'
         ELSE 'other' END AS items_kind,
    CASE WHEN items_kind = 'array' THEN json_extract(doc, '$[*]') END AS items,
    len(items) AS item_count
FROM lenient
