"""Join the payment and watchlist streams by card, regardless of which side arrives first.

The join has no time bound, so every payment must be kept in state. State is stored in Parquet,
partitioned by card, and each micro-batch joins the new rows of each side with the matching
partitions of the other. Because this is a batch join, a hot key can be spread across many tasks.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit, unix_micros

from txwatch.functions.times import to_microseconds
from txwatch.operators.alerts import MatchConfig, match_watchlist
from txwatch.operators.skew import is_broadcastable
from txwatch.session import in_parallel
from txwatch.storage.scratch import cached
from txwatch.storage.warehouse import Table, Warehouse
from txwatch.streaming.runner import Counters, for_each_batch

_SIDES = ("payments", "entries")
# Spark estimates Parquet size from compressed bytes. Broadcast rows can be larger by this factor.
_UNPACKED = 8


def get_state_tables(table: Table) -> list[Table]:
    """Return the payment and watchlist entry state tables for the join that writes to `table`."""
    name = table.name.partition(".")[2]
    return [
        replace(
            table,
            name=f"state.{name}_{side}",
            comment=f"The {side} that later rows can match",
            bucket_by=join_key,
        )
        for side, join_key in zip(_SIDES, ("card_number", "watchlist_id"), strict=True)
    ]


def match_streams(
    warehouse: Warehouse,
    table: Table,
    payments: DataFrame,
    entries: DataFrame,
    config: MatchConfig,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `write_batch` with each micro-batch's new `match_watchlist` rows and its batch id.

    All input columns are kept in state. As in Spark's stream-stream joins, late rows are dropped
    using the watermark in effect during the previous batch. Job progress reports the
    `late_payments`, `late_entries`, `kept_payments` and `kept_entries` counters.
    """
    entries = entries.filter("watchlist_id IS NOT NULL")
    payment_state, entry_state = (
        warehouse.versioned(state_table, df.schema)
        for state_table, df in zip(
            get_state_tables(table), (payments, entries), strict=True
        )
    )
    combined_stream = payments.selectExpr(
        "*", "'payments' AS side", "event_time AS time"
    ).unionByName(
        entries.selectExpr("*", "'entries' AS side", "effective_from AS time"),
        allowMissingColumns=True,
    )

    def get_or_set_max_event_times(
        batch_id: int, new_times: dict | None = None
    ) -> dict[str, int]:
        """Return the max event time per side as of a batch, saving `new_times` if not yet stored.

        Sides with no event time so far are omitted.
        """
        if batch_id < 0:
            return {}
        return warehouse.pinned(f"clocks-{batch_id}", lambda: new_times, of=table)

    def join_sides(*sides: DataFrame) -> DataFrame:
        """Join with a shuffle unless one side is small, since broadcasts repeat every batch."""
        can_broadcast = any(is_broadcastable(side, _UNPACKED) for side in sides)
        return match_watchlist(*sides, config, may_broadcast=can_broadcast)

    def process_batch(batch: DataFrame, batch_id: int) -> Counters:
        watermark = _compute_watermark(
            get_or_set_max_event_times(batch_id - 2), config.lateness
        )
        is_late = coalesce(unix_micros("time") <= lit(watermark), lit(False))
        max_event_times = get_or_set_max_event_times(batch_id - 1)
        counters = {}
        with cached(batch) as batch:
            stats_df = batch.groupBy("side").agg(
                F.max(unix_micros("time")), count_if(is_late), count_if(~is_late)
            )
            stats_by_side = {side: stats for side, *stats in stats_df.collect()}
            in_parallel(
                warehouse.spark,
                lambda: payment_state.append(
                    batch.filter("side = 'payments'").filter(~is_late), batch_id
                ),
                lambda: entry_state.append(
                    batch.filter("side = 'entries'").filter(~is_late), batch_id
                ),
            )
        for side in _SIDES:
            batch_max_time, late_count, on_time_count = stats_by_side.get(
                side, (None, 0, 0)
            )
            counters |= {f"late_{side}": late_count, f"kept_{side}": on_time_count}
            if batch_max_time is not None:
                max_event_times[side] = max(
                    batch_max_time, max_event_times.get(side, batch_max_time)
                )
        get_or_set_max_event_times(batch_id, max_event_times)

        new_payments = payment_state.read_version(batch_id)
        new_entries = entry_state.read_version(batch_id)
        matches = join_sides(new_payments, new_entries)
        if batch_id:
            old_entries = entry_state.near(new_payments, "card_number").read(
                before=batch_id
            )
            old_payments = payment_state.near(new_entries, "watchlist_id").read(
                before=batch_id
            )
            matches = matches.union(join_sides(new_payments, old_entries))
            matches = matches.union(join_sides(old_payments, new_entries))
        write_batch(matches, batch_id)
        return counters

    for_each_batch(combined_stream, warehouse, table, process_batch)


def _compute_watermark(
    max_event_times: dict[str, int], lateness: timedelta | None
) -> int | None:
    """Return the slower side's max event time minus the allowed lateness.

    The result is in epoch microseconds, rounded down to a whole millisecond.
    """
    if lateness is None or len(max_event_times) < len(_SIDES):
        return None
    return (min(max_event_times.values()) - to_microseconds(lateness)) // 1000 * 1000
