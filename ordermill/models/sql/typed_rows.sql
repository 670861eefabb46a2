-- Rows with typed headers, cleaned contacts and a list of typed lines.
SELECT
    trim(r.order_id, ' ') AS order_id,
    trim(r.customer_id, ' ') AS customer_id,
    CASE WHEN regexp_full_match(r.order_date, ' *\d{4}-\d\d-\d\d *') AND r.order_date NOT LIKE '%0000-%'
         THEN try_cast(r.order_date AS DATE) END AS order_date,
    try_cast(regexp_extract(r.order_total, numeral, 1) AS DECIMAL(12, 2)) AS order_total,
    trim(r.customer_name, ' ') AS customer_name,
    replace(r.customer_phone, '"', '') AS phone,
    lower(trim(r.customer_email, ' ')) AS email,
    regexp_full_match(phone, '\+[0-9]{1,3}-[0-9]{6,10}') AS is_valid_phone,
    regexp_full_match(email, '[a-z0-9._%+\-]+@[a-z0-9.\-]+\.[a-z]{2,}') AS is_valid_email,
    list_transform(coalesce(items, []), lambda item, place: {
        'line_number': place - 1,
        'product_id': trim(item ->> '$.product_id', ' '),
        'product_name': trim(item ->> '$.product_name', ' '),
        'quantity': try_cast(
            try_cast(regexp_extract(item ->> '$.quantity', numeral, 1) AS DECIMAL(38, 0)) AS BIGINT),
        'unit_price': try_cast(regexp_extract(item ->> '$.price', numeral, 1) AS DECIMAL(12, 2))
    }) AS lines,
    items, items_kind, item_count, _source_row_hash, _loaded_at,
    r.order_date AS date_text, r.order_total AS total_text, r.order_items AS items_text
FROM (SELECT *, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *\z' AS numeral FROM ${parsed_rows}) r
