"""Streaming jobs that populate the bronze, silver and gold tables.

Each job processes its new input, appends to its target table, stops, and returns the full table.
Pass `clock` to override the processing timestamps a job writes, making the run reproducible.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from txwatch import tables
from txwatch.operators import alerts, screening, windows
from txwatch.operators.alerts import MatchConfig
from txwatch.operators.ordered import first_row_per_group
from txwatch.operators.payments import (
    PAYMENT_RULES,
    accepted_payments,
    decode_envelope,
    recovered_payments,
    rejected_records,
    with_processing_time,
    with_digest,
)
from txwatch.operators.quality import Expectation
from txwatch.operators.watchlist import normalize_watchlist, project_watchlist
from txwatch.schemas import (
    FRAUD_ALERT_SCHEMA,
    HIGH_VALUE_ALERT_SCHEMA,
    KAFKA_POSITION_COLUMNS,
    WATCHLIST_ENTRY_SCHEMA,
)
from txwatch.sources.watchlist_files import bulk_file_listing, stream_lines
from txwatch.storage.scratch import cached
from txwatch.storage.warehouse import Table, Warehouse
from txwatch.streaming.runner import STATE_ON_HEAP, append_to_table, for_each_batch
from txwatch.streaming.watchlist_match import match_streams

# A lookup table, or a loader that jobs call once per micro-batch to get its current snapshot.
Lookup = DataFrame | Callable[[], DataFrame]
Rules = Sequence[Expectation]

# Above this many arrival timestamps, pushing an IN filter down to Parquet no longer helps.
_MAX_ARRIVAL_FILTER_VALUES = 200


def ingest_messages(
    warehouse: Warehouse, kafka_df: DataFrame, clock: datetime | None = None
) -> DataFrame:
    """Ingest every Kafka record into the bronze table as text."""
    records = with_processing_time(
        decode_envelope(kafka_df), "ingestion_timestamp", clock
    )
    return append_to_table(records, warehouse, tables.RAW_MESSAGES)


def ingest_watchlist(
    warehouse: Warehouse, landing_dir: str, clock: datetime | None = None
) -> DataFrame:
    """Ingest watchlist files line by line from a landing directory."""
    with bulk_file_listing(warehouse.spark):
        lines = stream_lines(warehouse.spark, landing_dir)
        entries = with_processing_time(
            project_watchlist(lines), "ingestion_timestamp", clock
        )
        return append_to_table(entries, warehouse, tables.RAW_WATCHLIST)


def clean_payments(
    warehouse: Warehouse,
    raw_messages: DataFrame,
    rules: Rules = PAYMENT_RULES,
    clock: datetime | None = None,
) -> DataFrame:
    """Write valid payments and report data quality metrics in the query progress."""
    bronze_df = raw_messages.withColumnRenamed(
        "ingestion_timestamp", "bronze_ingestion_timestamp"
    )
    payments = with_processing_time(
        accepted_payments(bronze_df, rules), "silver_ingestion_timestamp", clock
    )
    return append_to_table(payments, warehouse, tables.PAYMENTS)


def quarantine_messages(
    warehouse: Warehouse, raw_messages: DataFrame, rules: Rules = PAYMENT_RULES
) -> DataFrame:
    """Quarantine the records that `clean_payments` rejects, for repair and replay."""
    return append_to_table(
        rejected_records(raw_messages, rules), warehouse, tables.QUARANTINE
    )


def recover_payments(
    warehouse: Warehouse,
    quarantined_df: DataFrame,
    rules: Rules = PAYMENT_RULES,
    clock: datetime | None = None,
) -> DataFrame:
    """Repair quarantined records and write those that then pass the data quality rules."""
    payments = with_processing_time(
        recovered_payments(quarantined_df, rules), "silver_ingestion_timestamp", clock
    )
    return append_to_table(payments, warehouse, tables.RECOVERED_PAYMENTS)


def drop_copies(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    """Deduplicate payments by payload, keeping the first occurrence, with no time limit.

    The target table serves as the deduplication state: each micro-batch looks up its digests in
    the buckets they hash to.
    """
    hashed_df = with_digest(payments)
    target = warehouse.versioned(tables.DISTINCT_PAYMENTS, hashed_df.schema)

    def append_new_payments(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            first_row_per_group(
                batch_df, ["digest"], "kafka_timestamp", *KAFKA_POSITION_COLUMNS
            )
        ) as deduped_df:
            target.append(target.unseen(deduped_df, before=batch_id), batch_id)

    for_each_batch(hashed_df, warehouse, tables.DISTINCT_PAYMENTS, append_new_payments)
    return target.read()


def clean_watchlist(
    warehouse: Warehouse, raw_entries: DataFrame, clock: datetime | None = None
) -> DataFrame:
    """Normalize watchlist entries and write them to the silver table."""
    entries = normalize_watchlist(raw_entries).select(
        *WATCHLIST_ENTRY_SCHEMA.names, "source_file"
    )
    entries = with_processing_time(entries, "silver_ingestion_timestamp", clock)
    return append_to_table(entries, warehouse, tables.WATCHLIST)


def raise_fraud_alerts(
    warehouse: Warehouse,
    payments: DataFrame,
    watchlist: DataFrame,
    cardholders: Lookup,
    read_payments: Callable[[], DataFrame],
    match_config: MatchConfig = MatchConfig(),
    clock: datetime | None = None,
) -> DataFrame:
    """Write an alert for every payment made with a watchlisted card.

    The join state holds only each payment's card number, timestamps and Kafka position. The few
    matches are enriched using `read_payments`, which reads the source table of `payments`.
    """
    target = warehouse.versioned(tables.FRAUD_ALERTS, FRAUD_ALERT_SCHEMA)

    def write_alerts(matches: DataFrame, batch_id: int) -> None:
        with cached(matches) as matches:
            payment_details = _prune_by_arrival_time(matches, read_payments())
            enriched_df = alerts.with_payment_details(matches, payment_details)
            alerts_df = alerts.fraud_alerts(
                enriched_df,
                _resolve_lookup(cardholders),
                "inner",
                payment_details,
                clock,
            )
            target.append(alerts_df, batch_id)

    join_inputs = alerts.select_match_keys(payments), alerts.select_entry_details(
        watchlist
    )
    match_streams(
        warehouse, tables.FRAUD_ALERTS, *join_inputs, match_config, write_alerts
    )
    return target.read()


def raise_high_value_alerts(
    warehouse: Warehouse,
    payments: DataFrame,
    cardholders: Lookup,
    clock: datetime | None = None,
) -> DataFrame:
    """Write an alert for every payment that exceeds the customer's limit."""
    target = warehouse.versioned(tables.HIGH_VALUE_ALERTS, HIGH_VALUE_ALERT_SCHEMA)

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        target.append(
            alerts.high_value_alerts(
                batch_df, _resolve_lookup(cardholders), clock=clock
            ),
            batch_id,
        )

    alert_columns = (
        name for name in payments.columns if name in HIGH_VALUE_ALERT_SCHEMA.names
    )
    input_df = payments.select(*KAFKA_POSITION_COLUMNS, "amount", *alert_columns)
    for_each_batch(input_df, warehouse, tables.HIGH_VALUE_ALERTS, write_alerts)
    return target.read()


def screen_against_listings(
    warehouse: Warehouse, payments: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Write the payments made while their card had an active listing in a static watchlist.

    The job is stateless, so payments are never re-screened against entries that arrive later.
    """
    projected_df = payments.select(
        *KAFKA_POSITION_COLUMNS, "transaction_id", "customer_id", "card_number"
    )
    schema = f"{projected_df.schema.toDDL()}, event_time timestamp_ltz, listed_since timestamp_ltz"
    target = warehouse.versioned(tables.ACTIVE_LISTING_ALERTS, schema)

    def screen_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.append(screening.screen_active_listings(batch_df, watchlist), batch_id)

    input_df = payments.select(*projected_df.columns, "transaction_timestamp")
    for_each_batch(input_df, warehouse, tables.ACTIVE_LISTING_ALERTS, screen_batch)
    return target.read()


def count_minutes(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    """Write the payment count for each one-minute tumbling window once it closes."""
    counts = windows.tumbling_count(payments)
    return append_to_table(counts, warehouse, tables.MINUTE_COUNTS, STATE_ON_HEAP)


def count_sliding_windows(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    """Write the payment count for each five-minute sliding window once it closes."""
    counts = windows.sliding_count(payments)
    return append_to_table(counts, warehouse, tables.SLIDING_COUNTS, STATE_ON_HEAP)


def pin_match_config(
    warehouse: Warehouse,
    table: Table,
    match_config: MatchConfig,
    skew_from: DataFrame | None,
) -> MatchConfig:
    """Pin a stream-stream join's salting configuration on its first run.

    If the salts changed, new rows would no longer match rows already in the join state.
    """

    def compute_salt_config() -> dict:
        sized_config = match_config.sized_for(warehouse.spark, skew_from)
        return {
            "salts": sized_config.salts,
            "hot_cards": list(sized_config.hot_cards.items()),
        }

    salt_config = warehouse.pinned("salts", compute_salt_config, of=table)
    return replace(
        match_config,
        salts=salt_config["salts"],
        hot_cards=dict(salt_config["hot_cards"]),
    )


def _resolve_lookup(lookup: Lookup) -> DataFrame:
    return lookup if isinstance(lookup, DataFrame) else lookup()


def _prune_by_arrival_time(matches: DataFrame, payments: DataFrame) -> DataFrame:
    """Filter `payments` by arrival time to a superset of the matched payments.

    Files are written in arrival order, so predicate pushdown skips most of them.
    """
    arrival_time = col("kafka_timestamp")
    timestamps = (
        matches.select(arrival_time)
        .distinct()
        .limit(_MAX_ARRIVAL_FILTER_VALUES + 1)
        .toArrow()[0]
    )
    if len(timestamps) <= _MAX_ARRIVAL_FILTER_VALUES:
        return payments.filter(arrival_time.isin(timestamps.to_pylist()))
    [bounds] = (
        matches.agg(F.min(arrival_time), F.max(arrival_time)).toArrow().to_pylist()
    )
    return payments.filter(arrival_time.between(*bounds.values()))
