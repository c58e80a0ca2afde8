"""Track watermark progress per feed and measure how many late payments a watermark drops."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from txwatch.functions.times import (
    HOUR,
    MINUTE,
    to_microseconds,
    parse_iso_time,
    shift_timestamp,
    time_bucket_start,
)
from txwatch.operators.ordered import running_max, with_running_aggregates
from txwatch.operators.payments import filter_with_event_time
from txwatch.operators.skew import join_dimension
from txwatch.operators.windows import LATENESS
from txwatch.storage.scratch import materialize


def watermark_progress(
    payments: DataFrame, watchlist: DataFrame, allowed_lateness: timedelta = LATENESS
) -> DataFrame:
    """Report each feed's watermark per arrival hour, and which feed limits the join watermark."""
    arrivals = payments.select(
        time_bucket_start("kafka_timestamp", HOUR).alias("arrival_hour"),
        parse_iso_time("transaction_timestamp").alias("event_time"),
    ).unionByName(
        watchlist.select(
            time_bucket_start("ingestion_timestamp", HOUR).alias("arrival_hour"),
            "effective_from",
        ),
        allowMissingColumns=True,
    )
    # An unpartitioned window is safe at any feed size: one row per hour is under 9,000 a year.
    cumulative_window = Window.orderBy("arrival_hour")
    hourly_max_times = arrivals.groupBy("arrival_hour").agg(
        F.max("event_time").alias("paid"), F.max("effective_from").alias("listed")
    )
    return hourly_max_times.select(
        "arrival_hour",
        shift_timestamp(F.max("paid").over(cumulative_window), -allowed_lateness).alias(
            "payment_watermark"
        ),
        shift_timestamp(
            F.max("listed").over(cumulative_window), -allowed_lateness
        ).alias("watchlist_watermark"),
    ).selectExpr(
        "*",
        """CASE watchlist_watermark < payment_watermark
           WHEN true THEN watchlist_watermark WHEN false THEN payment_watermark
           END AS joint_watermark""",
        """CASE watchlist_watermark < payment_watermark
           WHEN true THEN 'WATCHLIST' WHEN false THEN 'PAYMENTS'
           END AS held_by""",
    )


def lateness_backtest(
    payments: DataFrame, delays_in_minutes: Sequence[int] = (1, 5, 15, 60, 360, 1440)
) -> DataFrame:
    """Count the payments that one-minute windows would have dropped at each watermark delay.

    Payments with the same `silver_ingestion_timestamp` belong to one micro-batch. All delays are
    evaluated in a single pass over the payments.
    """
    batch_window_counts = materialize(
        filter_with_event_time(payments)
        .groupBy(
            col("silver_ingestion_timestamp").alias("batch"),
            shift_timestamp(time_bucket_start("event_time", MINUTE), MINUTE).alias(
                "window_end"
            ),
        )
        .agg(count("*").alias("payments"), F.max("event_time").alias("latest"))
    )
    batches = with_running_aggregates(
        batch_window_counts.groupBy("batch").agg(F.max("latest").alias("latest")),
        [],
        ["batch"],
        reached=running_max(col("latest"), includes_own_row=False),
    )
    lateness_micros = unix_micros("reached") - unix_micros("window_end")
    dropped_counts = [
        F.sum(
            when(lateness_micros >= to_microseconds(delay * MINUTE), col("payments"))
        ).alias(f"lost_{delay}")
        for delay in delays_in_minutes
    ]
    window_counts = (
        join_dimension(
            batch_window_counts,
            batches.drop("latest"),
            "batch",
            spread_by=["window_end"],
        )
        .groupBy("window_end")
        .agg(F.sum("payments").alias("payments"), *dropped_counts)
    )
    delay_metrics = [
        struct(
            lit(delay).alias("delay_minutes"),
            zeroifnull(F.sum("payments")).alias("timed_rows"),
            zeroifnull(F.sum(f"lost_{delay}")).alias("lost_rows"),
            count(f"lost_{delay}").alias("affected_windows"),
        )
        for delay in delays_in_minutes
    ]
    return (
        window_counts.agg(array(*delay_metrics).alias("delays"))
        .select(inline("delays"))
        .withColumn("lost_share", try_divide("lost_rows", "timed_rows"))
    )


def count_corrections(stored_counts: DataFrame, true_counts: DataFrame) -> DataFrame:
    """Return upserts for windows whose stored count is missing or lower than the true count."""
    stored_counts = stored_counts.selectExpr(
        "window_start", "transaction_count AS stored_count"
    )
    return (
        true_counts.join(stored_counts, "window_start", "left")
        .filter("transaction_count > zeroifnull(stored_count)")
        .selectExpr(
            "window_start",
            "window_end",
            "zeroifnull(stored_count) AS stored_count",
            "transaction_count",
            "if(stored_count IS NULL, 'INSERT', 'UPDATE') AS change_type",
        )
    )
