"""Fixed schemas of the service's tables, for readers that must not infer types (streams, ingests)."""

# The request log as the service writes it.
REQUEST_SCHEMA = (
    "request_id bigint, session_id string, received_at timestamp_ntz, logged_at timestamp_ntz, question string, "
    "file_name string, tool string, rounds int, success boolean, status_code int, processing_time double, error string"
)

# The services' log records.
LOG_SCHEMA = "log_id bigint, ts timestamp_ntz, arrived_at timestamp_ntz, service string, level string, message string, request_id bigint"

# Sales records as loaded into the store.
PURCHASE_SCHEMA = (
    "order_id bigint, order_date string, customer_id string, product_id string, amount double, quantity bigint, "
    "region string, loaded_at timestamp_ntz"
)

# Upload folder listing entries (file notices).
LISTING_SCHEMA = "file_id bigint, path string, file_name string, size_bytes bigint, modified_at timestamp_ntz, uploaded_by string"
