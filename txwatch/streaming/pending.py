"""Timeout alerts for pending payments that do not receive a final status in time.

Pending transactions are kept as state across batches. For settled or alerted ones, only the id and
a timestamp are stored, partitioned by id and looked up only when a pending row arrives for that id.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, unix_micros

from txwatch import tables
from txwatch.functions.times import DAY, to_microseconds, shift_timestamp
from txwatch.operators.ordered import first_row_per_group
from txwatch.operators.windows import LATENESS
from txwatch.schemas import KAFKA_POSITION_COLUMNS
from txwatch.storage.scratch import cached
from txwatch.storage.warehouse import Warehouse
from txwatch.streaming.runner import for_each_batch

FINAL_STATUSES = ("APPROVED", "DECLINED", "REVERSED")

_ALERT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "card_number",
    "merchant_id",
    "amount",
    "currency",
)
_DECISION_SCHEMA = (
    "transaction_id string, settled_at timestamp_ltz, has_alerted boolean"
)


def raise_stale_pending_alerts(
    warehouse: Warehouse,
    payments: DataFrame,
    timeout: timedelta = DAY,
    lateness: timedelta = LATENESS,
) -> DataFrame:
    """Alert on each transaction with no final status within `timeout` of its first pending row.

    Uses Kafka arrival time, since every version of a payment has the same event time. An alert is
    raised once the stream is more than `lateness` past `due_at`, and is never retracted.
    """
    table = tables.STALE_PENDING_ALERTS
    events = payments.select(
        *_ALERT_COLUMNS, *KAFKA_POSITION_COLUMNS, "kafka_timestamp", "status"
    )

    def select_pending(df: DataFrame) -> DataFrame:
        return df.filter("status = 'PENDING'").select(
            *_ALERT_COLUMNS,
            col("kafka_timestamp").alias("pending_since"),
            shift_timestamp("kafka_timestamp", timeout).alias("due_at"),
            *KAFKA_POSITION_COLUMNS,
        )

    pending_state = warehouse.versioned(
        tables.WAITING_TRANSACTIONS, select_pending(events).schema
    )
    alerts = warehouse.versioned(
        table, select_pending(events).drop(*KAFKA_POSITION_COLUMNS).schema
    )
    decision_state = warehouse.versioned(tables.DECIDED_TRANSACTIONS, _DECISION_SCHEMA)

    def get_stream_time(batch: DataFrame, batch_id: int) -> int | None:
        def compute_stream_time() -> int | None:
            previous_time = get_stream_time(batch, batch_id - 1) if batch_id else None
            max_arrival_time = F.max(unix_micros("kafka_timestamp"))
            return batch.agg(
                greatest(max_arrival_time, lit(previous_time).cast("long"))
            ).first()[0]

        return warehouse.pinned(f"clock-{batch_id}", compute_stream_time, of=table)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        settled = (
            batch.filter(col("status").isin(*FINAL_STATUSES))
            .groupBy("transaction_id")
            .agg(
                F.min("kafka_timestamp").alias("settled_at"),
                lit(False).alias("has_alerted"),
            )
        )
        candidates = pending_state.read(before=batch_id).union(select_pending(batch))
        first_pending = first_row_per_group(
            candidates, ["transaction_id"], "pending_since", *KAFKA_POSITION_COLUMNS
        )
        decisions = decision_state.near(select_pending(batch)).read(before=batch_id)
        is_resolved = expr(
            "opened.transaction_id = decision.transaction_id"
            " AND (has_alerted OR settled_at <= due_at)"
        )
        unsettled = first_pending.alias("opened").join(
            decisions.union(settled).alias("decision"), is_resolved, "left_anti"
        )
        is_overdue = unix_micros("due_at") + to_microseconds(lateness) < lit(
            get_stream_time(batch, batch_id)
        )
        with cached(unsettled) as unsettled:
            alerts.append(unsettled.filter(is_overdue), batch_id)
            pending_state.replace(unsettled.filter(~is_overdue), batch_id)
        alerted = alerts.read_version(batch_id).select(
            "transaction_id", lit(None), lit(True)
        )
        decision_state.append(settled.union(alerted), batch_id)

    def cache_and_process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as batch:
            process_batch(batch, batch_id)

    for_each_batch(events, warehouse, table, cache_and_process_batch)
    return alerts.read()
