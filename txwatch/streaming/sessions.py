"""Sessionize the payment stream by card and store each session when it closes.

Spark's session windows close on a millisecond watermark that starts at the Unix epoch. This job
keeps open sessions in a state table instead, so it has microsecond precision at any date.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from txwatch import tables
from txwatch.functions.times import MINUTE, shift_timestamp
from txwatch.operators.payments import filter_with_event_time
from txwatch.operators.windows import (
    LATENESS,
    merge_sessions,
    build_partial_sessions,
    compute_watermark,
)
from txwatch.storage.scratch import materialize
from txwatch.storage.warehouse import Warehouse
from txwatch.streaming.runner import for_each_batch


def close_sessions(
    warehouse: Warehouse,
    payments: DataFrame,
    gap: timedelta = 30 * MINUTE,
    lateness: timedelta = LATENESS,
) -> DataFrame:
    """Store and return the sessions closed by more than `gap` of inactivity.

    A payment is dropped as late if a session containing only that payment would have closed in an
    earlier batch.
    """
    events = filter_with_event_time(payments).select(
        "card_number", "event_time", "status", "is_international"
    )
    schema = build_partial_sessions(events, gap).schema
    open_sessions = warehouse.versioned(tables.OPEN_SESSIONS, schema)
    closed_sessions = warehouse.versioned(tables.CARD_SESSIONS, schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The latest payment's session always stays open, so the watermark can be derived from state.
        state = open_sessions.read(before=batch_id)
        previous_watermark = compute_watermark(state, "last_payment_at", lateness)
        on_time = batch.filter(
            coalesce(shift_timestamp("event_time", gap) > previous_watermark, lit(True))
        )
        sessions = materialize(
            merge_sessions(state.union(build_partial_sessions(on_time, gap)), gap)
        )
        watermark = compute_watermark(sessions, "last_payment_at", lateness)
        is_closed = shift_timestamp("last_payment_at", gap) <= watermark
        closed_sessions.append(sessions.filter(is_closed), batch_id)
        open_sessions.replace(sessions.filter(~is_closed), batch_id)

    for_each_batch(events, warehouse, tables.CARD_SESSIONS, process_batch)
    return closed_sessions.read()
