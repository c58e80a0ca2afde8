"""Parse Kafka records into validated payments. All functions support batch and streaming input."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from txwatch.functions.columns import evaluate_once
from txwatch.functions.json_objects import parse_object
from txwatch.functions.text import decode_utf8, is_not_blank
from txwatch.functions.times import parse_iso_time
from txwatch.operators import quality
from txwatch.operators.ordered import first_row_per_group
from txwatch.operators.quality import Expectation
from txwatch.schemas import PAYMENT_SCHEMA, KAFKA_POSITION_COLUMNS

_ID_COLUMNS = ("transaction_id", "customer_id", "card_number", "merchant_id")
# All four IDs are required. Refunds and zero amounts are legitimate, so the amount rule only warns.
PAYMENT_RULES = (
    *(
        Expectation(f"valid_{column}", f"{column} IS NOT NULL", "drop")
        for column in _ID_COLUMNS
    ),
    Expectation("valid_amount", "amount > 0", "warn"),
)
RULE_FIELDS = (*_ID_COLUMNS, "amount")

# Channels on which `device_id` is the payer's own device rather than a terminal.
REMOTE_CHANNELS = ("ONLINE", "MOBILE")
# Channels that require the card to be physically present.
CARD_PRESENT_CHANNELS = ("POS", "ATM")


def with_processing_time(
    df: DataFrame, name: str, fixed_time: datetime | None = None
) -> DataFrame:
    """Add the processing time as an audit column. Pass `fixed_time` for reproducible runs."""
    return df.withColumn(
        name, current_timestamp() if fixed_time is None else lit(fixed_time)
    )


def decode_envelope(records: DataFrame) -> DataFrame:
    """Decode each record's key and value as UTF-8, preserving its Kafka metadata."""
    decoded_columns = (decode_utf8(col(name)).alias(name) for name in ("key", "value"))
    return records.select(
        *decoded_columns, "topic", "partition", "offset", "timestamp", "timestampType"
    )


def parse_transactions(
    raw: DataFrame, fields: Sequence[str] = tuple(PAYMENT_SCHEMA.names)
) -> DataFrame:
    """Add the payload's `fields` to decoded records and prefix the metadata columns with `kafka_`.

    A missing or mistyped field is null. `is_object` indicates whether the value was a JSON object.
    """
    column_mapping = {
        name: f"kafka_{name}" for name in ("topic", "partition", "offset", "timestamp")
    }
    payload = parse_object(
        "value", StructType([PAYMENT_SCHEMA[name] for name in fields])
    )
    parsed = raw.withColumnsRenamed(column_mapping).withColumn(
        "payload", evaluate_once(payload)
    )
    is_object = isnotnull("payload").alias("is_object")
    return parsed.select("payload.*", "*", is_object).drop(
        "payload", "key", "timestampType"
    )


def accepted_payments(
    raw: DataFrame, rules: Sequence[Expectation] = PAYMENT_RULES
) -> DataFrame:
    """Parse decoded records and return the valid payments, reporting per-rule metrics."""
    parsed = parse_transactions(raw).drop("value", "is_object")
    return quality.expect_or_drop(quality.observe_rules(parsed, rules), rules)


def rejected_records(
    raw: DataFrame, rules: Sequence[Expectation] = PAYMENT_RULES
) -> DataFrame:
    """Return the records that `accepted_payments` drops, with the reason and the raw value."""
    cause = (
        when(~is_not_blank("value"), "NO_VALUE")
        .when(~col("is_object"), "NOT_AN_OBJECT")
        .otherwise("MISSING_ID")
    )
    rejected = parse_transactions(raw).filter(~quality.is_accepted(rules))
    return rejected.select(
        *KAFKA_POSITION_COLUMNS,
        "kafka_timestamp",
        cause.alias("cause"),
        quality.failed_rules(rules, "drop").alias("failed_rules"),
        "transaction_id",
        col("value").alias("raw_value"),
    )


def recovered_payments(
    rejected: DataFrame, rules: Sequence[Expectation] = PAYMENT_RULES
) -> DataFrame:
    """Apply lossless repairs to `rejected_records` and return those that parse as valid payments.

    `repair` is UNWRAPPED for payloads in a single-element array and RECASED for field names in the
    wrong case. Values are never imputed, so truncated messages and missing IDs stay rejected.
    """
    unwrapped = regexp_replace("raw_value", r"(?s)^\s*\[(.*)\]\s*\z", "$1")
    case_normalized = unwrapped
    for name in PAYMENT_SCHEMA.names:
        case_normalized = regexp_replace(
            case_normalized, rf'(?i)(?<!\\)"{name}"(?=\s*:)', f'"{name}"'
        )
    repaired = rejected.select(
        *KAFKA_POSITION_COLUMNS,
        "kafka_timestamp",
        when(unwrapped != col("raw_value"), "UNWRAPPED")
        .otherwise("RECASED")
        .alias("repair"),
        case_normalized.alias("value"),
    )
    return accepted_payments(repaired, rules)


def corrected_payments(rejected: DataFrame, corrections: DataFrame) -> DataFrame:
    """Parse each rejected record's latest correction and return valid ones with `correction_id`.

    If the latest correction is invalid, there is no fallback to an earlier, valid one.
    """
    latest = first_row_per_group(
        corrections, KAFKA_POSITION_COLUMNS, desc("sent_at"), desc("correction_id")
    )
    value = decode_utf8(col("corrected_value")).alias("value")
    corrected = rejected.select(*KAFKA_POSITION_COLUMNS, "kafka_timestamp").join(
        latest.select(*KAFKA_POSITION_COLUMNS, "correction_id", value),
        list(KAFKA_POSITION_COLUMNS),
    )
    return accepted_payments(corrected)


def with_digest(payments: DataFrame) -> DataFrame:
    """Add `digest`, a 32-byte SHA-256 hash that identifies payments with equal payloads."""
    # Adding zero normalizes -0.0 to 0.0, so that equal amounts hash the same.
    payload = struct(*PAYMENT_SCHEMA.names).withField("amount", col("amount") + 0.0)
    return payments.withColumn("digest", unhex(sha2(to_json(payload), 256)))


def with_event_time(payments: DataFrame) -> DataFrame:
    """Add `event_time`, parsed from `transaction_timestamp`, or null if parsing fails."""
    return payments.withColumn(
        "event_time", evaluate_once(parse_iso_time("transaction_timestamp"))
    )


def filter_with_event_time(payments: DataFrame) -> DataFrame:
    """Add `event_time` and drop payments where it is null."""
    return with_event_time(payments).filter("event_time IS NOT NULL")


def event_time_report(payments: DataFrame) -> DataFrame:
    """Report each payment's event time, timestamp parse status and arrival delay."""
    parse_status = (
        when(isnull("transaction_timestamp"), "MISSING")
        .when(isnull("event_time"), "UNREADABLE")
        .otherwise("OK")
    )
    return with_event_time(payments).select(
        *KAFKA_POSITION_COLUMNS,
        "transaction_id",
        "event_time",
        parse_status.alias("verdict"),
        (unix_micros("kafka_timestamp") - unix_micros("event_time")).alias(
            "delay_micros"
        ),
    )
