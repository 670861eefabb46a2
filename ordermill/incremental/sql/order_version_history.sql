WITH runs AS (
    SELECT DISTINCT ON (order_id, _loaded_at) * FROM ${stg_orders on feed_rows}
    WHERE order_id != '' ORDER BY _source_row_hash DESC
), changes AS (
    FROM runs
    QUALIFY _source_row_hash IS DISTINCT FROM lag(_source_row_hash) OVER (PARTITION BY order_id ORDER BY _loaded_at)
)
SELECT order_id, row_number() OVER versions AS version_number, customer_id, order_date, order_total,
    _source_row_hash, _loaded_at AS valid_from, lead(_loaded_at) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY order_id ORDER BY _loaded_at)
