"""Deduplication of transactions, customers and watchlist entries to the latest version per key.

Each `latest_*` function preserves its input schema, and its result is independent of row order
and of how the rows are batched. An upsert is therefore that function applied to the union of the
stored and new rows. All of them partially aggregate before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, expr, lit, max_by, struct, when

from txwatch.operators.ordered import (
    first_row_per_group,
    forward_fill,
    with_running_aggregates,
    backward_fill,
)
from txwatch.operators.skew import find_hot_keys, key_hash
from txwatch.schemas import CARDHOLDER_SCHEMA, PAYMENT_SCHEMA, KAFKA_POSITION_COLUMNS
from txwatch.storage.scratch import materialize
from txwatch.storage.versioned import BucketSpec

_ARRIVAL_ORDER = ("kafka_timestamp", *KAFKA_POSITION_COLUMNS)
_ENTRY_PRECEDENCE = ("effective_from", "source_file", "status", "risk_level", "action")

# The only columns, besides the id, that `latest_transactions` needs from a superseded version.
TRANSACTION_VERSION_ORDER = (*_ARRIVAL_ORDER, "change_type")


def transaction_versions(payments: DataFrame) -> DataFrame:
    """Convert new payments to the input schema of `latest_transactions`."""
    return payments.select(
        *PAYMENT_SCHEMA.names, *_ARRIVAL_ORDER, lit("INSERT").alias("change_type")
    )


def initial_transactions(history: DataFrame, bucket_spec: BucketSpec) -> DataFrame:
    """Build the initial load for `latest_transactions`: the latest historical record per id.

    Rows are deduplicated within the table's buckets, so one shuffle serves both deduplication and
    the write. Hot keys with too many rows for one task are deduplicated first.
    """
    versions = transaction_versions(history)
    keys = ["transaction_id"]
    latest_first = list(map(desc, _ARRIVAL_ORDER))
    if hot_keys := find_hot_keys(versions, keys):
        is_hot = key_hash(keys).isin(list(hot_keys))
        deduplicated_hot = first_row_per_group(
            versions.filter(is_hot), keys, *latest_first
        )
        versions = versions.filter(~is_hot).union(deduplicated_hot)
    latest = first_row_per_group(
        bucket_spec.deal(versions), ["bucket", *keys], *latest_first
    )
    return latest.withColumn("change_type", lit("KEEP"))


def latest_transactions(versions: DataFrame) -> DataFrame:
    """Return the last record to arrive per transaction id, preferring the initial load on ties.

    `change_type` is relative to the initial load: KEEP, UPDATE or INSERT.
    """
    in_initial_load = col("change_type") != "INSERT"
    merged = versions.groupBy("transaction_id").agg(
        _max_row_by(versions, [*_ARRIVAL_ORDER, in_initial_load]),
        bool_or(in_initial_load).alias("was_loaded"),
    )
    change_type = expr(
        "if(was_loaded AND change_type = 'INSERT', 'UPDATE', change_type)"
    )
    latest = merged.select("row.*", "was_loaded")
    return latest.withColumn("change_type", change_type).drop("was_loaded")


def cardholder_snapshot(cardholders: DataFrame) -> DataFrame:
    """Convert customer rows to `latest_cardholders` input that sorts before any update."""
    return cardholders.selectExpr(
        *CARDHOLDER_SCHEMA.names,
        "bigint(NULL) AS last_update_id",
        "cast(NULL AS timestamp_ltz) AS changed_at",
        "false AS is_deleted",
    )


def cardholder_versions(updates: DataFrame) -> DataFrame:
    """Convert updates to the input schema of `latest_cardholders`."""
    return updates.selectExpr(
        *CARDHOLDER_SCHEMA.names,
        "update_id AS last_update_id",
        "changed_at",
        "change_type = 'DELETE' AS is_deleted",
    )


def latest_cardholders(versions: DataFrame) -> DataFrame:
    """Return each customer's latest row, keeping tombstones so late updates cannot undo deletes."""
    latest_row = _max_row_by(versions, ["changed_at", "last_update_id"])
    return versions.groupBy("customer_id").agg(latest_row).select("row.*")


def existing_cardholders(versions: DataFrame) -> DataFrame:
    """Return the reader-facing customer table, excluding soft-deleted customers."""
    return versions.filter("NOT is_deleted").select(
        *CARDHOLDER_SCHEMA.names, "last_update_id"
    )


def entry_versions(watchlist: DataFrame) -> DataFrame:
    """Convert cleaned watchlist entries to the input schema of `latest_entries`."""
    return watchlist.filter("watchlist_id IS NOT NULL").selectExpr(
        "watchlist_id",
        "status",
        "risk_level",
        "action",
        "effective_from",
        "source_file",
        "effective_from AS first_effective_from",
        "1L AS entry_count",
    )


def latest_entries(versions: DataFrame) -> DataFrame:
    """Return the last entry to take effect, first effective time and count per watchlist id."""
    merged = versions.groupBy("watchlist_id").agg(
        F.max(struct(*_ENTRY_PRECEDENCE)).alias("entry"),
        F.min("first_effective_from").alias("first_effective_from"),
        F.sum("entry_count").alias("entry_count"),
    )
    return merged.select("*", "entry.*").select(*versions.columns)


def limit_changes(updates: DataFrame) -> DataFrame:
    """Return the resulting limit and deletion flag per customer and `changed_at`."""
    is_deleted = col("change_type") == "DELETE"
    limit = when(~is_deleted, col("transaction_limit"))
    return updates.groupBy("customer_id", "changed_at").agg(
        max_by(limit, "update_id").alias("transaction_limit"),
        max_by(is_deleted, "update_id").alias("is_deleted"),
    )


def limit_periods(updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of customer limits, from `valid_from` up to `valid_to`."""
    partition_by = ["customer_id"]
    order_by = ["changed_at"]
    state = struct("is_deleted", "transaction_limit")
    changes = with_running_aggregates(
        limit_changes(updates),
        partition_by,
        order_by,
        before=forward_fill(state, includes_own_row=False),
    )
    period_starts = materialize(
        changes.filter(~state.eqNullSafe(col("before"))).drop("before")
    )
    periods = with_running_aggregates(
        period_starts,
        partition_by,
        order_by,
        valid_to=backward_fill(col("changed_at"), includes_own_row=False),
    )
    return periods.filter("NOT is_deleted").selectExpr(
        "customer_id", "changed_at AS valid_from", "valid_to", "transaction_limit"
    )


def _max_row_by(df: DataFrame, order_by: Sequence[Column | str]) -> Column:
    return max_by(struct(*df.columns), struct(*order_by)).alias("row")
