"""Skew-resistant running aggregates, forward and backward fills, as-of joins and ranks.

A window function sends each group to one task, which stalls a job when one card holds a third of
the payments. `with_running_aggregates` range-partitions such a group into chunks, runs the window
within each chunk, and merges in the other chunks' partial aggregates. The as-of join, trailing sums
and ranks are built on it.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Literal, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    inline,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    try_element_at,
    when,
)

from txwatch.functions.columns import null_safe_join_condition
from txwatch.functions.times import shift_timestamp, time_bucket_index
from txwatch.operators.skew import (
    DRAWS_PER_PIECE,
    sample_rows,
    hot_keys_from_sample,
    join_dimension,
    key_hash,
    may_be_skewed,
    row_identity_columns,
)
from txwatch.schemas import KAFKA_POSITION_COLUMNS
from txwatch.storage.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate: `total`, `running_max`, `forward_fill` or `backward_fill`."""

    value: Column
    kind: Literal["sum", "max", "last"]
    looks_ahead: bool = False
    includes_own_row: bool = True

    def over(self, window: WindowSpec, order: Sequence[str]) -> Column:
        """Evaluate over `window`. Look-ahead sorts in reverse, as an expanding frame is O(n)."""
        direction = desc if self.looks_ahead else asc
        frame = window.orderBy(*map(direction, order)).rowsBetween(
            Window.unboundedPreceding, 0 if self.includes_own_row else -1
        )
        if self.kind == "last":
            return last(self.value, ignorenulls=True).over(frame)
        return self.summary(order).over(frame)

    def summary(self, order: Sequence[str]) -> Column:
        """Return the partial aggregate expression for a whole chunk."""
        if self.kind == "sum":
            return F.sum(self.value)
        if self.kind == "max":
            return F.max(self.value)
        agg_func = min_by if self.looks_ahead else max_by
        return agg_func(self.value, when(isnotnull(self.value), struct(*order)))

    def from_other_pieces(self, partial_col: str) -> Self:
        """Return an aggregate over the partials of earlier chunks (later ones for look-ahead)."""
        return replace(self, value=col(partial_col), includes_own_row=False)

    def combined(self, local_value: Column, carry_over: Column) -> Column:
        """Merge a row's chunk-local result with the carry-over from other chunks."""
        if self.kind == "sum":
            return coalesce(local_value + carry_over, local_value, carry_over)
        if self.kind == "max":
            return greatest(local_value, carry_over)
        return coalesce(local_value, carry_over)


def total(value: Column, *, includes_own_row: bool = True) -> RunningAggregate:
    """Define a running sum of `value`."""
    return RunningAggregate(value, "sum", includes_own_row=includes_own_row)


def running_max(value: Column, *, includes_own_row: bool = True) -> RunningAggregate:
    """Define a running maximum of `value`."""
    return RunningAggregate(value, "max", includes_own_row=includes_own_row)


def forward_fill(value: Column, *, includes_own_row: bool = True) -> RunningAggregate:
    """Define a forward fill: the last non-null value up to the current row."""
    return RunningAggregate(value, "last", includes_own_row=includes_own_row)


def backward_fill(value: Column, *, includes_own_row: bool = True) -> RunningAggregate:
    """Define a backward fill: the first non-null value from the current row onward."""
    return RunningAggregate(
        value, "last", looks_ahead=True, includes_own_row=includes_own_row
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, partitioned by `keys` and sorted by `order`.

    Detects hot keys eagerly, in one narrow pass. `rows` is read more than once and must be
    deterministic; materialize it first if it is expensive to compute.
    """
    hot_keys = {}
    if may_be_skewed(rows):
        sample = sample_rows(rows, keys, struct(*order).alias("place"))
        hot_keys = hot_keys_from_sample(sample, rows.sparkSession)
    if not hot_keys:
        window = Window.partitionBy(*keys)
        return rows.withColumns(
            {name: agg.over(window, order) for name, agg in aggregates.items()}
        )

    chunked = _range_partition_hot_keys(rows, keys, order, sample, list(hot_keys))
    # One row per hot-key chunk. This is smaller than the sample, so it is safe to broadcast.
    carry_over = (
        chunked.filter(key_hash(keys).isin(list(hot_keys)))
        .groupBy(*keys, "piece")
        .agg(*(agg.summary(order).alias(name) for name, agg in aggregates.items()))
        .withColumns(
            {
                name: agg.from_other_pieces(name).over(
                    Window.partitionBy(*keys), ["piece"]
                )
                for name, agg in aggregates.items()
            }
        )
    )
    chunk_window = Window.partitionBy(*keys, "piece")
    local_results = chunked.withColumns(
        {name: agg.over(chunk_window, order) for name, agg in aggregates.items()}
    )
    joined = local_results.alias("own").join(
        broadcast(carry_over.alias("passed_on")),
        null_safe_join_condition("own", "passed_on", [*keys, "piece"]),
        "left",
    )
    return joined.select(
        *(f"own.{column}" for column in rows.columns if column not in aggregates),
        *(
            agg.combined(col(f"own.{name}"), col(f"passed_on.{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    join_key: str,
    event_time: str,
    change_time: str,
    spread_by: Sequence[str] = KAFKA_POSITION_COLUMNS,
) -> DataFrame:
    """Join each event to the latest change for its key at or before the event time.

    Change columns are null if there is no match or the event time is null. `changes` must be unique
    by key and time. Both sides are unioned and sorted to avoid a per-key Cartesian product.
    """
    change_cols = [column for column in changes.columns if column != join_key]
    change_rows = changes.filter(isnotnull(join_key) & isnotnull(change_time)).select(
        join_key,
        col(change_time).alias(event_time),
        lit(False).alias("is_event"),
        struct(*change_cols).alias("change"),
    )
    timeline = events.withColumn("is_event", lit(True)).unionByName(
        change_rows, allowMissingColumns=True
    )
    order = [event_time, "is_event", *spread_by]
    matched = with_running_aggregates(
        materialize(timeline), [join_key], order, in_force=forward_fill(col("change"))
    )
    return matched.filter("is_event").select(*events.columns, "in_force.*")


def with_trailing_sums(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    lookback: timedelta,
    spread_by: Sequence[str] = KAFKA_POSITION_COLUMNS,
    **values: Column,
) -> DataFrame:
    """Add a per-group rolling sum of each value over the interval `[time - lookback, time)`.

    A sliding range frame is re-aggregated for every row, and subtracting from a running total
    would accumulate rounding errors. Instead, time is split into buckets of length `lookback`.
    A row's sum is the running total of its bucket plus the previous bucket's unexpired values.
    """
    bucket = time_bucket_index(time, lookback)

    def build_step(
        kind: str, step_bucket: Column, step_time: Column, row: Column
    ) -> Column:
        fields = {
            "step": lit(kind),
            "step_slot": step_bucket,
            "step_time": step_time,
            "row": row,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    shared_cols = [*keys, *spread_by]
    steps = array(
        build_step("asks", bucket, col(time), struct(*rows.drop(*shared_cols).columns)),
        build_step("enters", bucket, col(time), lit(None)),
        build_step("expires", bucket + 1, shift_timestamp(time, lookback), lit(None)),
    )
    timeline = rows.withColumns(values).select(*shared_cols, *values, inline(steps))
    partial_sums = {
        f"{name}_{kind}": RunningAggregate(
            when(col("step") == kind, col(name)), "sum", looks_ahead
        )
        for name in values
        for kind, looks_ahead in (("enters", False), ("expires", True))
    }
    # Steps with the same timestamp sort alphabetically: "asks", "enters", "expires".
    summed = with_running_aggregates(
        timeline,
        [*keys, "step_slot"],
        ["step_time", "step", *spread_by],
        **partial_sums,
    )
    sum_exprs = (
        f"zeroifnull({name}_enters) + zeroifnull({name}_expires) AS {name}"
        for name in values
    )
    return (
        summed.filter("step = 'asks'")
        .select("*", "row.*")
        .selectExpr(*rows.columns, *sum_exprs)
    )


def with_rank(rows: DataFrame, score_col: str, rank_col: str) -> DataFrame:
    """Add a rank by descending score, with gaps after ties. Scores must not be null.

    Only the distinct scores are sorted; their ranks are then joined back to the rows.
    """
    score_counts = (
        rows.groupBy(score_col)
        .count()
        .withColumn("descending", -col(score_col).cast("long"))
    )
    score_counts = with_running_aggregates(
        score_counts, [], ["descending"], at_or_above=total(col("count"))
    )
    ranks = score_counts.select(
        score_col, expr("at_or_above - count + 1").alias(rank_col)
    )
    ranked = join_dimension(
        rows, ranks, score_col, spread_by=row_identity_columns(rows)
    )
    return ranked.select(*rows.columns, rank_col)


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return each group's first row by `order`. Each task applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter("place = 1").drop("place")


def _range_partition_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sample: pa.Table,
    hot_keys: list[int],
) -> DataFrame:
    """Add the chunk index `piece`, which increases with `order` for hot keys and is 0 otherwise."""
    sorted_sample = sort_array(collect_list("place"))
    boundaries = (
        rows.sparkSession.createDataFrame(sample)
        .filter(col("key").isin(hot_keys))
        .groupBy(col("key").alias("cut_key"))
        .agg(
            F.filter(
                sorted_sample, lambda _, index: (index + 1) % DRAWS_PER_PIECE == 0
            ).alias("cuts")
        )
    )
    chunked = rows.join(broadcast(boundaries), key_hash(keys) == col("cut_key"), "left")
    chunked = chunked.withColumn("piece", lit(0))
    chunk_index = col("piece")
    # Binary search for the number of range boundaries at or before the row.
    for power in reversed(range((len(sample) // DRAWS_PER_PIECE).bit_length())):
        reaches_boundary = try_element_at("cuts", chunk_index + 2**power) <= struct(
            *order
        )
        chunked = chunked.withColumn(
            "piece", chunk_index + when(reaches_boundary, 2**power).otherwise(0)
        )
    return chunked.select(*rows.columns, "piece")
