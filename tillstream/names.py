"""Topic, schema subject, consumer group and table names that external systems depend on."""

SALE_TOPIC = "raw_sale_events_topic"
REVENUE_TOPIC = "store_revenue_output"
RAW_TEXT_TOPIC = "poc_raw_sale_events"
MALFORMED_TEXT_TOPIC = "poc_malformed_sale_events"
REJECTED_TEXT_TOPIC = "poc_rejected_sale_events"
RELAYED_TEXT_TOPIC = "poc_transformed_sale_events"
DEAD_LETTER_TOPIC = "snowflake-sink-dlq"

SALE_SUBJECT = "raw_sale_events_topic-value"

RELAY_GROUP = "uppercase-consumer-group"
DASHBOARD_GROUP = "python_dashboard_group"

DOCUMENT_DATABASE = "sales_db"
DOCUMENT_COLLECTION = "raw_events"

# Target warehouse table for each text topic.
WAREHOUSE_TABLES = {
    RAW_TEXT_TOPIC: "KAFKA_POC_RAW_SALES",
    MALFORMED_TEXT_TOPIC: "KAFKA_POC_RAW_SALES_MALFORMED",
    REJECTED_TEXT_TOPIC: "KAFKA_POC_RAW_SALES_REJECTED",
}
