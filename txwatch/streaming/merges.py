"""Streaming jobs that incrementally merge each micro-batch into a table.

Each batch reads the affected partitions from the snapshot preceding it and writes only its own
keys. Replays are therefore idempotent, and the cost of a batch does not scale with table size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from txwatch import tables
from txwatch.operators import changes, sketches
from txwatch.operators.skew import join_dimension, row_identity_columns
from txwatch.schemas import ENTITY_COLUMNS, KAFKA_POSITION_COLUMNS
from txwatch.storage.scratch import materialize
from txwatch.storage.warehouse import Table, Warehouse
from txwatch.streaming.runner import for_each_batch

_LISTED_CARD_SCHEMA = """card_number string, listed_at timestamp_ltz, earlier_payments bigint,
    approved_payments bigint, first_arrival timestamp_ltz, last_arrival timestamp_ltz"""


def merge_stream(
    versions: DataFrame,
    warehouse: Warehouse,
    table: Table,
    reduce_to_latest: Callable[[DataFrame], DataFrame],
    initial_df: DataFrame | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert a stream into a keyed table, optionally seeded from `initial_df`, and return it.

    If stored rows are only ever kept or replaced whole, pass the columns that determine the latest
    version as `order_by`. Each batch then reads only the key and those columns, and writes only
    the incoming rows that are the latest for their key.
    """
    target = warehouse.versioned(table, versions.schema)
    if initial_df is not None:
        target.replace(initial_df, version=0)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        incoming_df = materialize(batch_df)
        existing_df = target.near(incoming_df).read(before=version)
        if order_by:
            existing_df = existing_df.select(*table.key, *order_by)
            incoming_df = incoming_df.withColumn("is_new", lit(True))
        keys = incoming_df.select(*table.key).distinct()
        matched_df = join_dimension(
            existing_df,
            keys,
            table.key,
            "left_semi",
            spread_by=row_identity_columns(existing_df),
        )
        latest_df = reduce_to_latest(
            incoming_df.unionByName(matched_df, allowMissingColumns=True)
        )
        target.upsert(latest_df.filter("is_new") if order_by else latest_df, version)

    for_each_batch(versions, warehouse, table, merge_batch)
    return target.read(keys_first=bool(order_by))


def merge_transactions(
    warehouse: Warehouse, history: DataFrame, payments: DataFrame
) -> DataFrame:
    """Upsert the latest version of each transaction into a table seeded from payment history."""
    versions = changes.transaction_versions(payments)
    target = warehouse.versioned(tables.CURRENT_PAYMENTS, versions.schema)
    return merge_stream(
        versions,
        warehouse,
        tables.CURRENT_PAYMENTS,
        changes.latest_transactions,
        (
            None
            if target.versions()
            else changes.initial_transactions(history, target.buckets)
        ),
        changes.TRANSACTION_VERSION_ORDER,
    )


def load_cardholders(warehouse: Warehouse, snapshot: DataFrame) -> None:
    """Initialize the cardholder table from a snapshot. No-op if it is already initialized."""
    versions = changes.cardholder_snapshot(snapshot)
    warehouse.versioned(tables.CARDHOLDERS, versions.schema).replace(
        versions, version=0
    )


def merge_cardholders(
    warehouse: Warehouse, snapshot: DataFrame, updates: DataFrame
) -> DataFrame:
    """Apply possibly out-of-order CDC inserts, updates and deletes to a cardholder snapshot."""
    load_cardholders(warehouse, snapshot)
    versions = changes.cardholder_versions(updates)
    merged_df = merge_stream(
        versions, warehouse, tables.CARDHOLDERS, changes.latest_cardholders
    )
    return changes.existing_cardholders(merged_df)


def merge_watchlist(warehouse: Warehouse, watchlist: DataFrame) -> DataFrame:
    """Upsert the latest entry for each watchlisted ID."""
    versions = changes.entry_versions(watchlist)
    return merge_stream(
        versions, warehouse, tables.CURRENT_WATCHLIST, changes.latest_entries
    )


def trace_listed_cards(
    warehouse: Warehouse, payments: DataFrame, entries: DataFrame
) -> DataFrame:
    """Aggregate each listed card's payments that arrived before its first watchlist entry.

    Payment history is kept in a narrow table instead of join state. A card is recomputed only when
    it is first listed, its listing time moves earlier, or a new payment predates its listing.
    """
    events = payments.selectExpr(
        *KAFKA_POSITION_COLUMNS,
        "card_number",
        "kafka_timestamp",
        "status = 'APPROVED' AS is_approved"
    ).unionByName(
        entries.filter("watchlist_id IS NOT NULL").selectExpr(
            "watchlist_id AS card_number", "ingestion_timestamp AS entry_at"
        ),
        allowMissingColumns=True,
    )
    history_table = warehouse.versioned(tables.CARD_ARRIVALS, events.schema)
    cards_table = warehouse.versioned(tables.LISTED_CARDS, _LISTED_CARD_SCHEMA)

    def update_card_stats(batch_df: DataFrame, batch_id: int) -> None:
        history_table.append(batch_df, batch_id)
        incoming_df = history_table.read_version(batch_id)
        earliest_arrivals = incoming_df.groupBy("card_number").agg(
            F.min("entry_at").alias("entry_at"),
            F.min("kafka_timestamp").alias("paid_at"),
        )
        affected_cards = materialize(
            earliest_arrivals.join(
                cards_table.near(incoming_df).read(before=batch_id),
                "card_number",
                "left",
            )
            .filter(
                "coalesce(least(entry_at, paid_at) < listed_at, entry_at IS NOT NULL)"
            )
            .selectExpr("card_number", "least(entry_at, listed_at) AS listed_at")
        )
        # The history includes watchlist entries, so a card with no payments still gets a row.
        pre_listing_time = when(
            expr("kafka_timestamp < listed_at"), col("kafka_timestamp")
        )
        card_stats = (
            join_dimension(
                history_table.near(affected_cards).read(), affected_cards, "card_number"
            )
            .groupBy("card_number", "listed_at")
            .agg(
                count(pre_listing_time).alias("earlier_payments"),
                count(when(col("is_approved"), pre_listing_time)).alias(
                    "approved_payments"
                ),
                F.min(pre_listing_time).alias("first_arrival"),
                F.max(pre_listing_time).alias("last_arrival"),
            )
        )
        cards_table.upsert(card_stats, batch_id)

    for_each_batch(events, warehouse, tables.LISTED_CARDS, update_card_stats)
    return cards_table.read().filter("earlier_payments > 0")


def summarize_frequencies(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    """Aggregate a stream into a single-row table of frequent-items sketches and return it."""
    entities = payments.select(*ENTITY_COLUMNS.values())
    empty_df = warehouse.spark.createDataFrame([], entities.schema)
    schema = sketches.frequency_summary(empty_df).schema
    target = warehouse.versioned(tables.FREQUENT_ENTITIES, schema)

    def merge_sketches(batch_df: DataFrame, batch_id: int) -> None:
        summaries = target.read(before=batch_id).union(
            sketches.frequency_summary(batch_df)
        )
        target.replace(sketches.combine_summaries(summaries), batch_id)

    for_each_batch(entities, warehouse, tables.FREQUENT_ENTITIES, merge_sketches)
    return target.read()
