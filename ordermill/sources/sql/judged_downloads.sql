WITH shaped AS (
    SELECT download_id, run_at, url, http_status,
        coalesce(any_value(fields) FILTER (place = 1), []) AS names,
        count(place) AS records,
        count(place) > count(fields) OR count(DISTINCT len(fields)) > 1 AS is_ragged,
        ['customer_id', 'customer_name', 'customer_phone', 'customer_email',
         'order_id', 'order_date', 'order_total', 'order_items'] AS expected
    FROM extract_downloads LEFT JOIN ${csv_records} ON origin = 'download' AND id = download_id
    GROUP BY download_id, run_at, url, http_status
)
SELECT *,
    CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'fetch_error'
         WHEN is_ragged THEN 'bad_csv'
         WHEN NOT list_has_all(names, expected) THEN 'missing_columns' END AS defect
FROM shaped
