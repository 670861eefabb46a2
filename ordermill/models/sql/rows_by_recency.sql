SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY order_date DESC NULLS LAST, _loaded_at DESC, order_id DESC NULLS LAST, _source_row_hash DESC
) AS recency
FROM ${typed_rows}
