"""Input table schemas and the column lists derived from them."""

# Raw payment record schema. Order matters: it defines both the field order of delivered files
# and the column order used to break ties between versions of a transaction.
RAW_FIELDS = {
    "transaction_id": "string",
    "customer_id": "string",
    "transaction_timestamp": "string",
    "transaction_amount": "decimal(18,2)",
    "currency": "string",
    "merchant_id": "string",
    "merchant_category": "string",
    "payment_method": "string",
    "channel": "string",
    "device_type": "string",
    "device_id": "string",
    "ip_address": "string",
    "customer_age": "int",
    "customer_region": "string",
    "account_age_days": "int",
    "is_international": "int",
    "previous_fraud_flag": "int",
    "fraud_label": "int",
}
DELIVERY_FIELDS = {
    **RAW_FIELDS,
    "load_batch_id": "bigint",
    "ingestion_dt": "timestamp_ntz",
}
LANDING_LINE_FIELDS = {
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}
SCORE_LOG_FIELDS = {
    "transaction_id": "string",
    "customer_id": "string",
    "transaction_datetime": "timestamp_ntz",
    "transaction_amount": "decimal(18,2)",
    "merchant_category": "string",
    "channel": "string",
    "customer_region": "string",
    "is_international": "int",
    "previous_fraud_flag": "int",
    "fraud_label": "int",
    "model_version": "string",
    "fraud_probability": "double",
}
MODEL_SETTING_FIELDS = {"model_version": "string", "alert_threshold": "double"}

RAW_COLUMNS = tuple(RAW_FIELDS)
CLEAN_COLUMNS = tuple(
    "transaction_datetime" if name == "transaction_timestamp" else name
    for name in RAW_COLUMNS
)
EXPORT_COLUMNS = (*RAW_COLUMNS, "transaction_datetime")

# Columns that identify a payment or a party. Always excluded from model inputs and feature exports.
IDENTIFIERS = (
    "transaction_id",
    "customer_id",
    "merchant_id",
    "device_id",
    "ip_address",
)

# Lineage metadata for the initial staging load; later deliveries have higher batch IDs.
SOURCE_SYSTEM = "FraudCSV"
FIRST_BATCH = 1
