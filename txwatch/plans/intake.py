"""Ingestion, cleaning and data quality jobs for the transaction and watchlist feeds."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from txwatch import tables
from txwatch.operators import audits, payments, quality, watchlist
from txwatch.plans.inputs import Inputs
from txwatch.plans.shared_sql import FEED_CTES, LISTING_TIME_SQL, STORED_CTES
from txwatch.plans.stages import DECODE_ENVELOPE_SQL, expect_or_drop
from txwatch.plans.updates import MIDWAY
from txwatch.schemas import WATCHLIST_ENTRY_SCHEMA
from txwatch.session import in_parallel
from txwatch.sources.kafka import KafkaConnection, live_topic
from txwatch.sources.replay import Feed, Replay
from txwatch.sources.watchlist_files import file_name, restore_files, with_file_arrival
from txwatch.storage.warehouse import Warehouse
from txwatch.streaming import layers
from txwatch.streaming.typed_watchlist import ingest_typed_watchlist


def ingest_transaction_messages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the Kafka topic into bronze, decoded but unparsed.

    Kafka retention expires old records. Bronze retains every record with its partition and offset
    so that downstream layers can be rebuilt.
    """
    return layers.ingest_messages(
        Warehouse(spark, root), Inputs(spark, data_dir).topic()
    )


INGEST_TRANSACTION_MESSAGES_SQL = DECODE_ENVELOPE_SQL


def kafka_source(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    connection: KafkaConnection | None = None,
) -> DataFrame:
    """Ingest the topic from the last checkpoint and report counts and offsets per partition.

    Reads the live topic if `connection` is given; otherwise replays the archived topic.
    """
    topic = (
        live_topic(spark, connection) if connection else Inputs(spark, data_dir).topic()
    )
    ingested = layers.ingest_messages(Warehouse(spark, root), topic)
    return ingested.groupBy("topic", "partition").agg(
        count("*").alias("record_count"),
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("next_offset"),
    )


KAFKA_SOURCE_SQL = """
SELECT kafka_topic AS topic, kafka_partition AS partition, count(*) AS record_count,
    min(kafka_offset) AS first_offset, max(kafka_offset) + 1 AS next_offset
FROM card_messages GROUP BY ALL"""


def ingest_watchlist_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest new watchlist files into bronze, one row per non-blank line.

    Producers change formats without notice, so data that does not match the schema goes to
    `_rescued_data`. The table stores the full source path; the result has only the file name.
    """
    warehouse = Warehouse(spark, root)
    landing_dir = warehouse.path("landing.watchlist")
    restore_files(Inputs(spark, data_dir).read("watchlist_lines"), landing_dir)
    ingested = layers.ingest_watchlist(warehouse, landing_dir)
    return ingested.withColumn("source_file", file_name("source_file"))


def clean_transactions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse bronze messages into typed payments for downstream jobs.

    Messages missing any of the four required IDs are dropped; invalid amounts are counted but
    retained. The JSON is parsed once here so that consumers do not have to parse it again.
    """
    warehouse = Warehouse(spark, root)
    layers.ingest_messages(warehouse, Inputs(spark, data_dir).topic())
    return layers.clean_payments(warehouse, warehouse.stream(tables.RAW_MESSAGES))


CLEAN_TRANSACTIONS_SQL = f"{FEED_CTES} SELECT * FROM accepted"


def clean_watchlist(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Normalize watchlist entries for matching.

    IDs and labels arrive with inconsistent casing, and timestamps arrive as strings. No entries
    are dropped; unparseable timestamps become null.
    """
    raw_entries = Inputs(spark, data_dir).stream("watchlist_entries")
    return layers.clean_watchlist(Warehouse(spark, root), raw_entries)


CLEAN_WATCHLIST_SQL = f"""{STORED_CTES}
SELECT * EXCLUDE (rescued_data, ingestion_timestamp) FROM watchlist"""


def quarantine_transactions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine rejected messages with their raw payload and failed validation rules.

    Otherwise, producer errors would appear only in metrics and the payments would be lost.
    """
    warehouse = Warehouse(spark, root)
    layers.ingest_messages(warehouse, Inputs(spark, data_dir).topic())
    return layers.quarantine_messages(warehouse, warehouse.stream(tables.RAW_MESSAGES))


QUARANTINE_TRANSACTIONS_SQL = rf"""{FEED_CTES}
SELECT kafka_partition, kafka_offset, kafka_timestamp,
    CASE WHEN regexp_matches(value, '\S') IS NOT TRUE THEN 'NO_VALUE'
        WHEN payload IS NULL THEN 'NOT_AN_OBJECT' ELSE 'MISSING_ID' END AS cause,
    concat_ws(',',
        if(transaction_id IS NULL, 'valid_transaction_id', NULL),
        if(customer_id IS NULL, 'valid_customer_id', NULL),
        if(card_number IS NULL, 'valid_card_number', NULL),
        if(merchant_id IS NULL, 'valid_merchant_id', NULL)) AS failed_rules,
    transaction_id, value AS raw_value
FROM messages WHERE failed_rules <> ''"""


def quarantine_replay(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Repair quarantined messages with only wrapping or spelling errors, and store each once."""
    warehouse = Warehouse(spark, root)
    quarantine_transactions(spark, data_dir, warehouse.root)
    return layers.recover_payments(warehouse, warehouse.stream(tables.QUARANTINE))


def apply_message_corrections(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply producer corrections to quarantined messages and store the valid payments.

    Unlike automatic repair, this recovers payments with truncated payloads or missing IDs.
    """
    warehouse = Warehouse(spark, root)
    quarantined = quarantine_transactions(spark, data_dir, warehouse.root)
    corrections = Inputs(spark, data_dir).read("message_corrections")
    corrected = payments.corrected_payments(quarantined, corrections)
    return warehouse.replace(tables.CORRECTED_PAYMENTS, corrected)


APPLY_MESSAGE_CORRECTIONS_SQL = f"""
WITH latest AS (
    SELECT kafka_partition, kafka_offset, correction_id, corrected_value AS message_value
    FROM message_corrections
    SEMI JOIN ({QUARANTINE_TRANSACTIONS_SQL}) USING (kafka_partition, kafka_offset)
    QUALIFY row_number() OVER (
        PARTITION BY kafka_partition, kafka_offset ORDER BY sent_at DESC, correction_id DESC) = 1
), card_messages AS (
    SELECT latest.*, kafka_topic, kafka_timestamp
    FROM latest JOIN main.card_messages USING (kafka_partition, kafka_offset)
)
SELECT parsed.* EXCLUDE (kafka_topic), correction_id
FROM ({FEED_CTES} FROM accepted) parsed JOIN latest USING (kafka_partition, kafka_offset)"""


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes and failures per data quality rule, before any messages are dropped.

    A spike in a rule's failures identifies the field that a producer has broken.
    """
    messages = Inputs(spark, data_dir).decoded_messages()
    parsed = payments.parse_transactions(messages, payments.RULE_FIELDS)
    return quality.rule_counts(parsed, payments.PAYMENT_RULES)


EXPECTATION_METRICS_SQL = f"""{FEED_CTES}, results AS (
    UNPIVOT (
        SELECT count(transaction_id) AS valid_transaction_id,
            count(customer_id) AS valid_customer_id, count(card_number) AS valid_card_number,
            count(merchant_id) AS valid_merchant_id, count(*) FILTER (amount > 0) AS valid_amount
        FROM messages
    ) ON COLUMNS(*) INTO NAME rule VALUE passed
)
SELECT rule, if(rule = 'valid_amount', 'warn', 'drop') AS action, passed,
    (SELECT count(*) FROM messages) - passed AS failed
FROM results"""


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payment's event time, parse status and event-to-Kafka latency.

    Payments without an event time are excluded from all windows, which can explain low counts.
    """
    return payments.event_time_report(Inputs(spark, data_dir).payments())


PARSE_EVENT_TIME_SQL = f"""{STORED_CTES}
SELECT kafka_partition, kafka_offset, transaction_id, event_time,
    CASE WHEN transaction_timestamp IS NULL THEN 'MISSING'
        WHEN event_time IS NULL THEN 'UNREADABLE' ELSE 'OK' END AS verdict,
    epoch_us(kafka_timestamp) - epoch_us(event_time) AS delay_micros
FROM payments"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, offset gaps and out-of-order timestamps per Kafka partition.

    Gaps can indicate data loss, and partition skew indicates a poorly chosen message key.
    """
    return audits.audit_offsets(Inputs(spark, data_dir).read("card_messages"))


TOPIC_OFFSET_AUDIT_SQL = """
SELECT kafka_partition, count(*) AS record_count, min(kafka_offset) AS first_offset,
    max(kafka_offset) AS last_offset, count(*) FILTER (skipped > 0) AS gap_count,
    coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
    count(*) FILTER (is_backward) AS backward_steps,
    coalesce(sum(octet_length(message_value)), 0)::BIGINT AS value_bytes
FROM (
    SELECT *, kafka_offset - lag(kafka_offset) OVER w - 1 AS skipped,
        kafka_timestamp < lag(kafka_timestamp) OVER w AS is_backward
    FROM card_messages WINDOW w AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
) GROUP BY ALL"""


def layer_reconciliation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Report per partition whether each bronze record was accepted or quarantined exactly once."""
    warehouse = Warehouse(spark, root)
    raw = layers.ingest_messages(warehouse, Inputs(spark, data_dir).topic())
    accepted, quarantined = in_parallel(
        spark,
        lambda: layers.clean_payments(warehouse, warehouse.stream(tables.RAW_MESSAGES)),
        lambda: layers.quarantine_messages(
            warehouse, warehouse.stream(tables.RAW_MESSAGES)
        ),
    )
    return audits.reconcile(raw, accepted, quarantined)


LAYER_RECONCILIATION_SQL = f"""{FEED_CTES}
SELECT kafka_partition, count(*) AS raw_records, count(a.transaction_id) AS accepted_records,
    raw_records - accepted_records AS quarantined_records, 0::BIGINT AS lost_records,
    0::BIGINT AS repeated_records
FROM card_messages LEFT JOIN accepted a USING (kafka_partition, kafka_offset)
GROUP BY kafka_partition"""


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift per field between stored payments and new valid messages."""
    data = Inputs(spark, data_dir)
    return audits.compute_field_drift(data.payments(), expect_or_drop(spark, data_dir))


FEED_DRIFT_SQL = f"""{FEED_CTES}, sides AS (
    SELECT * REPLACE (
        if(isfinite(amount), sign(amount) * floor(log10(1 + abs(amount)) + 1), amount) AS amount)
    FROM (SELECT *, false AS is_recent FROM card_payments
          UNION ALL BY NAME SELECT * EXCLUDE (kafka_timestamp), true AS is_recent FROM accepted)
), counts AS (
    SELECT field_name, value, count(*) FILTER (NOT is_recent) AS earlier,
        count(*) FILTER (is_recent) AS recent
    FROM (SELECT is_recent, COLUMNS({list(audits.DRIFT_FIELDS)})::TEXT FROM sides)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE is_recent))) GROUP BY ALL
), shares AS (
    SELECT *, (earlier + 0.5) / sum(earlier + 0.5) OVER f AS p,
        (recent + 0.5) / sum(recent + 0.5) OVER f AS q
    FROM counts WINDOW f AS (PARTITION BY field_name)
)
SELECT field_name, count(*) FILTER (earlier = 0) AS new_values,
    count(*) FILTER (recent = 0) AS vanished_values,
    sum(if(value IS NULL, earlier, 0)) / nullif(sum(earlier), 0) AS earlier_null_share,
    sum(if(value IS NULL, recent, 0)) / nullif(sum(recent), 0) AS recent_null_share,
    if(sum(earlier) > 0 AND sum(recent) > 0, sum((q - p) * ln(q / p)), NULL) AS stability_index
FROM shares GROUP BY field_name"""


def infer_json_schema(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Profile every field in the watchlist files and store the result.

    Scans all lines instead of sampling, since a new field may appear in only one file.
    """
    profile = watchlist.profile_fields(Inputs(spark, data_dir).read("watchlist_lines"))
    return Warehouse(spark, root).replace(tables.WATCHLIST_FIELDS, profile)


INFER_JSON_SCHEMA_SQL = f"""{FEED_CTES}, fields AS (
    SELECT field_name, is_known, count(*) AS line_count,
        count(*) FILTER (value_text IS NULL) AS null_count,
        list(DISTINCT json_type) FILTER (value_text IS NOT NULL) AS types
    FROM members GROUP BY ALL
)
SELECT field_name,
    CASE WHEN list_has_all(['BIGINT', 'UBIGINT'], types) THEN 'long'
        WHEN list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], types) THEN 'double'
        WHEN types = ['BOOLEAN'] THEN 'boolean' WHEN types = ['OBJECT'] THEN 'struct'
        WHEN types = ['ARRAY'] THEN 'array' ELSE 'string' END AS inferred_type,
    line_count, null_count, is_known
FROM fields"""


def json_file_source(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest new watchlist files with a typed column per field, rescuing schema mismatches.

    Fields in `WATCHLIST_ENTRY_SCHEMA` are always read as strings so that IDs do not lose digits.
    """
    warehouse = Warehouse(spark, root)
    landing = warehouse.path("landing.watchlist")
    restore_files(Inputs(spark, data_dir).read("watchlist_lines"), landing)
    ingested = ingest_typed_watchlist(
        warehouse, landing, text_fields=WATCHLIST_ENTRY_SCHEMA.names
    )
    return ingested.withColumn("source_file", file_name("source_file"))


def evolve_watchlist_schema(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cuts: Sequence[datetime] = MIDWAY,
) -> DataFrame:
    """Replay watchlist files incrementally and count typed and rescued values per run and field.

    A mostly rescued field has changed type since the run that added it to the schema.
    """
    warehouse = Warehouse(spark, root and f"{root}/replay/schema")
    lines = with_file_arrival(Inputs(spark, data_dir).read("watchlist_lines"))
    replay = Replay(
        warehouse.path("landing"), cuts, lines=Feed(lines, "file_landed_at")
    )
    landing_dir = warehouse.path("landing.watchlist")
    for run in replay.runs():
        restore_files(replay.instalment("lines", run), landing_dir)
        ingest_typed_watchlist(warehouse, landing_dir, run)
    return warehouse.read(tables.TYPED_COUNTS)


EVOLVE_WATCHLIST_SCHEMA_SQL = f"""{FEED_CTES}, files AS (
    SELECT file_name, if(timezone('UTC', min(landed_at)) < '2025-03-19', 1, 2) AS run_number
    FROM lines GROUP BY file_name
), typed AS (
    SELECT run_number, field_name, CASE WHEN json_type LIKE '%BIGINT' THEN 'long'
        WHEN json_type = 'OBJECT' THEN 'struct' WHEN json_type = 'VARCHAR' THEN 'string'
        WHEN json_type <> 'NULL' THEN lower(json_type) END AS value_type
    FROM members JOIN files USING (file_name)
), columns AS (
    SELECT field_name, CASE WHEN count(DISTINCT value_type) = 1 THEN min(value_type)
        WHEN bool_and(value_type IN ('long', 'double')) THEN 'double' ELSE 'string' END column_type
    FROM typed GROUP BY run_number, field_name
    QUALIFY row_number() OVER (
        PARTITION BY lower(field_name) ORDER BY run_number, field_name DESC) = 1
)
SELECT run_number, field_name, column_type,
    count(*) FILTER (value_type = column_type OR (column_type, value_type) = ('double', 'long')
        OR column_type = 'string' AND value_type NOT IN ('struct', 'array')) AS typed_count,
    count(*) - typed_count AS rescued_count
FROM typed LEFT JOIN columns USING (field_name) WHERE value_type IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT run_number, NULL, NULL, 0, count(*)
FROM lines JOIN files USING (file_name) WHERE payload IS NULL AND NOT is_blank GROUP BY 1"""


def rescue_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unknown field, nested value or malformed line in the watchlist files.

    Includes the file name and line number so that issues can be reported to the producer.
    """
    return watchlist.explode_rescued_data(
        Inputs(spark, data_dir).read("watchlist_lines")
    )


RESCUE_FIELDS_SQL = f"""{FEED_CTES}
SELECT file_name, line_number, field_name, if(is_known, 'MISTYPED', 'UNKNOWN') AS kind, value_text
FROM strays
UNION ALL
SELECT file_name, line_number, '', 'BROKEN', line_text
FROM lines WHERE payload IS NULL AND NOT is_blank"""


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total, blank, malformed and incomplete line counts per watchlist file.

    Helps trace an entry that never triggered an alert back to a faulty source file.
    """
    return watchlist.file_report(Inputs(spark, data_dir).read("watchlist_lines"))


FILE_LINEAGE_SQL = f"""{FEED_CTES}, judged AS (
    SELECT *, payload IS NOT NULL AS is_entry, {LISTING_TIME_SQL} AS effective,
        (file_name, line_number) IN (SELECT (file_name, line_number) FROM strays) AS has_strays
    FROM lines
)
SELECT file_name, count(*) AS line_count, count(*) FILTER (is_blank) AS blank_count,
    count(*) FILTER (is_entry) AS entry_count,
    count(*) FILTER (NOT is_entry AND NOT is_blank) AS broken_count,
    count(*) FILTER (has_strays) AS rescued_count,
    count(*) FILTER (is_entry AND watchlist_id IS NULL) AS missing_id_count,
    count(*) FILTER (is_entry AND effective IS NULL) AS missing_time_count,
    min(effective) AS first_effective, max(effective) AS last_effective
FROM judged GROUP BY ALL"""
