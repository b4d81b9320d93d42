"""Explicit schemas for the pipeline's records. No job infers a schema from files."""

# Partition and offset uniquely identify a record. Rows with the same key are redeliveries.
RECORD_KEY = ["partition_no", "offset_no"]
TOPIC_RECORD_KEY = ["topic", *RECORD_KEY]

# Sort order, oldest to newest, used wherever a job selects the first or latest record per key.
ARRIVAL_ORDER = ["appended_at", *RECORD_KEY]

LOG_POSITION_SCHEMA = "partition_no bigint, offset_no bigint, appended_at timestamp"
TOPIC_RECORD_SCHEMA = (
    f"topic string, {LOG_POSITION_SCHEMA}, msg_key binary, msg_value binary"
)

# Data contract for a sale. All fields are required, including nested ones.
SALE_FIELDS = [
    "user_id",
    "transaction_id",
    "store_id",
    "timestamp",
    "total_amount",
    "items",
]
SALE_SCHEMA = (
    "user_id string, transaction_id string, store_id string, timestamp string, total_amount float, "
    "items array<struct<item_id:string,price:float,quantity:int>>"
)
SALE_RECORD_SCHEMA = f"{LOG_POSITION_SCHEMA}, {SALE_SCHEMA}"

REQUEST_ENVELOPE_SCHEMA = "request_id bigint, received_at timestamp, sender string"
REQUEST_SCHEMA = f"{REQUEST_ENVELOPE_SCHEMA}, body string"

MINUTE_REVENUE_SCHEMA = "store_id string, window_end timestamp, total_revenue float"

REGISTRY_VERSION_SCHEMA = (
    "schema_id bigint, subject string, version_no int, schema_text string"
)
DEPLOYMENT_SCHEMA = (
    "deployment_id bigint, submitted_at timestamp, subject string, schema_text string"
)

OFFSET_COMMIT_SCHEMA = (
    "commit_id bigint, committed_at timestamp, group_id string, topic string, partition_no bigint, "
    "next_offset bigint"
)
