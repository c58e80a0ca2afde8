"""Schemas of the feeds and of the tables that the jobs read."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(*fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# Partition and offset uniquely identify a record in the topic; transaction IDs can repeat.
KAFKA_POSITION_COLUMNS = ("kafka_partition", "kafka_offset")

# Processing-time columns, whose values differ between runs.
PROCESSING_TIME_COLUMNS = (
    "ingestion_timestamp",
    "bronze_ingestion_timestamp",
    "silver_ingestion_timestamp",
    "alert_timestamp",
)

# Entity types involved in a payment, mapped to their ID columns.
ENTITY_COLUMNS = {
    "CARD": "card_number",
    "CUSTOMER": "customer_id",
    "DEVICE": "device_id",
    "MERCHANT": "merchant_id",
}

# The JSON payload of a payment message.
PAYMENT_SCHEMA = _build_schema(
    transaction_id=StringType(),
    customer_id=StringType(),
    card_number=StringType(),
    merchant_id=StringType(),
    merchant_name=StringType(),
    merchant_category=StringType(),
    amount=DoubleType(),
    currency=StringType(),
    transaction_type=StringType(),
    payment_channel=StringType(),
    device_id=StringType(),
    city=StringType(),
    country=StringType(),
    transaction_timestamp=StringType(),
    is_international=BooleanType(),
    status=StringType(),
)

# One line of a watchlist file. IDs are read as strings even when a producer writes them as numbers.
WATCHLIST_ENTRY_SCHEMA = _build_schema(
    watchlist_id=StringType(),
    watch_type=StringType(),
    status=StringType(),
    risk_level=StringType(),
    action=StringType(),
    reason_code=StringType(),
    reason_description=StringType(),
    reported_by=StringType(),
    country=StringType(),
    city=StringType(),
    effective_from=StringType(),
)

CARDHOLDER_SCHEMA = _build_schema(
    customer_id=StringType(),
    first_name=StringType(),
    last_name=StringType(),
    email=StringType(),
    transaction_limit=DoubleType(),
    risk_score=IntegerType(),
    customer_segment=StringType(),
)

ARCHIVE_SCHEMAS = {
    "card_messages": _build_schema(
        kafka_offset=LongType(),
        kafka_partition=IntegerType(),
        kafka_topic=StringType(),
        kafka_timestamp=TimestampType(),
        timestamp_type=IntegerType(),
        message_key=BinaryType(),
        message_value=BinaryType(),
    ),
    "card_payments": _build_schema(
        *PAYMENT_SCHEMA,
        kafka_topic=StringType(),
        kafka_partition=IntegerType(),
        kafka_offset=LongType(),
        kafka_timestamp=TimestampType(),
        bronze_ingestion_timestamp=TimestampType(),
        silver_ingestion_timestamp=TimestampType(),
    ),
    "watchlist_lines": _build_schema(
        file_name=StringType(),
        line_number=LongType(),
        landed_at=TimestampType(),
        line_text=StringType(),
    ),
    "watchlist_entries": _build_schema(
        *WATCHLIST_ENTRY_SCHEMA,
        rescued_data=StringType(),
        source_file=StringType(),
        ingestion_timestamp=TimestampType(),
    ),
    "cardholders": CARDHOLDER_SCHEMA,
    "cardholder_updates": _build_schema(
        *CARDHOLDER_SCHEMA,
        update_id=LongType(),
        change_type=StringType(),
        changed_at=TimestampType(),
    ),
    "fraud_labels": _build_schema(
        transaction_id=StringType(),
        is_fraud=BooleanType(),
        decided_at=TimestampType(),
    ),
    "mailbox_faults": _build_schema(
        email=StringType(),
        failing_attempts=IntegerType(),
        reply_text=StringType(),
    ),
    "message_corrections": _build_schema(
        correction_id=LongType(),
        kafka_partition=IntegerType(),
        kafka_offset=LongType(),
        sent_at=TimestampType(),
        corrected_value=BinaryType(),
    ),
}


def _texts(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


_BASE_ALERT_SCHEMA = _build_schema(
    *_texts("alert_id", "alert_type"),
    StructField("alert_timestamp", TimestampType()),
    *_texts("transaction_id", "customer_id", "customer_email", "customer_name"),
)
FRAUD_ALERT_SCHEMA = _build_schema(
    *_BASE_ALERT_SCHEMA,
    PAYMENT_SCHEMA["card_number"],
    PAYMENT_SCHEMA["amount"],
    *_texts(
        "currency",
        "merchant_id",
        "merchant_name",
        "merchant_category",
        "transaction_type",
    ),
    *_texts("payment_channel", "device_id", "transaction_city", "transaction_country"),
    StructField("transaction_timestamp", TimestampType()),
    *_texts("watchlist_id", "watch_type", "risk_level", "action"),
    *_texts("reason_code", "reason_description"),
    StructField("watchlist_effective_from", TimestampType()),
    *_texts("reported_by", "watchlist_city", "watchlist_country"),
)
HIGH_VALUE_ALERT_SCHEMA = _build_schema(
    *_BASE_ALERT_SCHEMA,
    StructField("transaction_amount", DoubleType()),
    CARDHOLDER_SCHEMA["transaction_limit"],
    *_texts("currency", "merchant_name", "merchant_category", "transaction_type"),
    *_texts("payment_channel", "city", "country"),
    PAYMENT_SCHEMA["is_international"],
    *_texts("transaction_timestamp", "status"),
)
