"""Column lists and declared schemas of the inputs."""

# Source columns of an order, listed in the order used to compute the row hash.
ORDER_COLUMNS = (
    "customer_id",
    "customer_name",
    "customer_phone",
    "customer_email",
    "order_id",
    "order_date",
    "order_total",
    "order_items",
)
HEADER_COLUMNS = ORDER_COLUMNS[:-1]
AUDIT_COLUMNS = ("_source_row_hash", "_loaded_at")
UNPARSED_COLUMNS = (*HEADER_COLUMNS, "order_items_raw", *AUDIT_COLUMNS)

ORDER_SCHEMA = ", ".join(f"{name} string" for name in ORDER_COLUMNS)
FEED_SCHEMA = f"{ORDER_SCHEMA}, _loaded_at timestamp"
DOWNLOAD_SCHEMA = (
    "download_id bigint, run_at timestamp, url string, http_status int, body string"
)
ARRIVAL_SCHEMA = "file_id bigint, file_path string, arrived_at timestamp, body string"
REQUEST_SCHEMA = "request_id bigint, metric_term string, dimension_term string, top_n int, question string"
