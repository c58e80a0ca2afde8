"""Event-time window aggregations over payments.

A window closes when it ends at or before the latest event time minus the allowed lateness. In
streaming that is when Spark emits it; in batch the same functions return only closed windows.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    timestamp_seconds,
    when,
    window,
    zeroifnull,
)

from txwatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_interval_string,
    shift_timestamp,
    time_bucket_index,
    time_bucket_start,
)
from txwatch.operators.payments import filter_with_event_time
from txwatch.storage.scratch import materialize

LATENESS = 5 * MINUTE


def window_counts(
    payments: DataFrame,
    size: timedelta,
    slide: timedelta,
    lateness: timedelta = LATENESS,
) -> DataFrame:
    """Return `transaction_count` for each closed, non-empty window."""
    df = filter_with_event_time(payments).withWatermark(
        "event_time", to_interval_string(lateness)
    )
    df = df.withColumn(
        "window",
        window("event_time", to_interval_string(size), to_interval_string(slide)),
    )
    bounds = [expr("window.start AS window_start"), expr("window.end AS window_end")]
    count = F.count("*").alias("transaction_count")
    if not df.isStreaming:
        counts = materialize(
            df.groupBy(*bounds).agg(count, F.max("event_time").alias("latest"))
        )
        is_closed = col("window_end") <= compute_watermark(counts, "latest", lateness)
        return counts.filter(is_closed).drop("latest")
    # Watermarks start at the Unix epoch, so a window from a reset clock would be late immediately.
    # State is therefore evicted on a copy of the window end, clamped to just after the epoch.
    closes_at = greatest("window.end", timestamp_seconds(lit(1))).alias(
        "closes_at", metadata=df.schema["window"].metadata
    )
    return (
        df.select("*", closes_at)
        .groupBy(*bounds, "closes_at")
        .agg(count)
        .drop("closes_at")
    )


def tumbling_count(
    payments: DataFrame, size: timedelta = MINUTE, lateness: timedelta = LATENESS
) -> DataFrame:
    """Count payments per tumbling (non-overlapping) window."""
    return window_counts(payments, size, size, lateness)


def sliding_count(
    payments: DataFrame,
    size: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
    lateness: timedelta = LATENESS,
) -> DataFrame:
    """Count payments per sliding window, with a new window starting every `slide`."""
    return window_counts(payments, size, slide, lateness)


def closed_minutes(
    payments: DataFrame, start: datetime, end: datetime, lateness: timedelta = LATENESS
) -> DataFrame:
    """Return the batch equivalent of `tumbling_count` for the minutes in `[start, end)`.

    Out-of-range payments form a single group, since the watermark needs only their latest time.
    """
    minute = time_bucket_start("event_time", MINUTE)
    window_start = when((minute >= start) & (minute < end), minute).alias(
        "window_start"
    )
    counts = materialize(
        filter_with_event_time(payments)
        .groupBy(window_start)
        .agg(
            F.count("*").alias("transaction_count"), F.max("event_time").alias("latest")
        )
    )
    is_closed = shift_timestamp("window_start", MINUTE) <= compute_watermark(
        counts, "latest", lateness
    )
    return counts.filter(is_closed).drop("latest")


def build_partial_sessions(payments: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate timestamped payments by card and time bucket.

    Buckets are `gap` wide, so a card's payments in one bucket always belong to the same session.
    """
    partial_sessions = payments.groupBy(
        "card_number", time_bucket_index("event_time", gap).alias("slot")
    ).agg(
        F.min("event_time").alias("first_payment_at"),
        F.max("event_time").alias("last_payment_at"),
        F.count("*").alias("transaction_count"),
        expr("count_if(status = 'DECLINED') AS declined_count"),
        count_if("is_international").alias("international_count"),
    )
    return partial_sessions.drop("slot")


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge sessions, or `build_partial_sessions` rows, that are at most `gap` apart.

    The window processes only one row per time bucket, even for high-volume cards.
    """
    card_window = Window.partitionBy("card_number").orderBy(
        "first_payment_at", "last_payment_at"
    )
    previous_max_end = F.max("last_payment_at").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = (
        F.sum(name).alias(name) for name in sessions.columns if name.endswith("_count")
    )
    return (
        sessions.withColumn(
            "starts_anew",
            col("first_payment_at") > shift_timestamp(previous_max_end, gap),
        )
        .withColumn("session", count_if("starts_anew").over(card_window))
        .groupBy("card_number", "session")
        .agg(
            F.min("first_payment_at").alias("first_payment_at"),
            F.max("last_payment_at").alias("last_payment_at"),
            *counts,
        )
        .drop("session")
    )


def traffic_spikes(
    minute_counts: DataFrame,
    factor: int = 3,
    min_count: int = 5,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Return the minutes whose count exceeds `factor` times the trailing mean over `lookback`."""
    lookback_minutes = lookback // MINUTE
    block_size = max(lookback, DAY)
    block = time_bucket_index("window_start", block_size)
    # Partition the series into time blocks. Minutes near the end of a block are replicated into
    # the next one to complete its lookback window.
    last_block = time_bucket_index(
        shift_timestamp("window_start", lookback), block_size
    )
    trailing_window = (
        Window.partitionBy("block")
        .orderBy(time_bucket_index("window_start", MINUTE))
        .rangeBetween(-lookback_minutes, -1)
    )
    count = col("transaction_count")
    trailing_sum = col("earlier")
    return (
        minute_counts.withColumn("block", explode(sequence(block, last_block)))
        .withColumn("earlier", zeroifnull(F.sum(count).over(trailing_window)))
        .filter(col("block") == block)
        .filter(
            (count >= min_count) & (count * lookback_minutes > trailing_sum * factor)
        )
        .select(
            "window_start", count, (trailing_sum / lookback_minutes).alias("baseline")
        )
    )


def compute_watermark(
    df: DataFrame, time_col: str, lateness: timedelta = LATENESS
) -> Column:
    """Return the latest `time_col` minus `lateness` as a scalar subquery; null if `df` is empty."""
    return df.agg(shift_timestamp(F.max(time_col), -lateness)).scalar()
