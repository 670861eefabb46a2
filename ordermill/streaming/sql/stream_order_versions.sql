SELECT order_id, _source_row_hash, min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at,
    count(*) AS times_received
FROM ${parsed_rows on feed_rows}
GROUP BY ALL
