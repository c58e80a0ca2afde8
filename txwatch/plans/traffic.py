"""Event-time traffic counts, and the effect of late data on the counts and the watchlist join."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from txwatch import tables
from txwatch.operators import lateness, windows
from txwatch.operators.alerts import MatchConfig
from txwatch.operators.payments import with_event_time
from txwatch.plans.inputs import Inputs
from txwatch.plans.shared_sql import STORED_CTES
from txwatch.schemas import KAFKA_POSITION_COLUMNS
from txwatch.sources.replay import Feed, Replay
from txwatch.storage.scratch import materialize
from txwatch.storage.warehouse import Warehouse
from txwatch.streaming import layers, progress
from txwatch.streaming.runner import STATE_ON_HEAP, append_to_table
from txwatch.streaming.watchlist_match import match_streams

# Replays stop and restart at these arrival times: after a week, and after one more day.
RESTARTS = (datetime(2025, 3, 10, tzinfo=UTC), datetime(2025, 3, 11, tzinfo=UTC))


def tumbling_count(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write payment counts for one-minute tumbling windows with a five-minute watermark delay.

    Windows use event time, so stalled ingestion does not look like a drop in traffic.
    """
    return layers.count_minutes(
        Warehouse(spark, root), Inputs(spark, data_dir).payment_stream()
    )


TUMBLING_COUNT_SQL = f"{STORED_CTES} SELECT * FROM minutes"


def sliding_count(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write payment counts for five-minute windows that slide every minute.

    The overlap smooths the per-minute counts. Each window is written once, when it closes.
    """
    payment_stream = Inputs(spark, data_dir).payment_stream()
    return layers.count_sliding_windows(Warehouse(spark, root), payment_stream)


SLIDING_COUNT_SQL = f"""{STORED_CTES}
SELECT window_start, window_end, count(*) AS transaction_count FROM slides GROUP BY ALL"""


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes with at least five payments and over three times the previous hour's mean.

    A spike can indicate an attack or a producer sending duplicates.
    """
    return windows.traffic_spikes(
        windows.tumbling_count(Inputs(spark, data_dir).payments())
    )


TRAFFIC_SPIKES_SQL = f"""{STORED_CTES}
SELECT window_start, transaction_count, coalesce(sum(transaction_count) OVER w, 0) / 60 AS baseline
FROM minutes
WINDOW w AS (ORDER BY window_start
    RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
QUALIFY transaction_count >= 5
    AND 60 * transaction_count > 3 * coalesce(sum(transaction_count) OVER w, 0)"""


def late_rows_in_windows(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    restarts: Sequence[datetime] = RESTARTS,
) -> DataFrame:
    """Replay the per-minute counts as three scheduled runs, recording which run closed each window.

    Late payments for a window closed by an earlier run are dropped, as in production.
    """
    warehouse = Warehouse(spark, root)
    timestamps_df = (
        Inputs(spark, data_dir)
        .payments()
        .select("transaction_timestamp", "kafka_timestamp")
    )
    landing_path = warehouse.path("landing.replayed_counts")
    replay = Replay(
        landing_path, restarts, payments=Feed(timestamps_df, "kafka_timestamp")
    )
    for run_number in replay.runs():
        counts_df = windows.tumbling_count(replay.stream("payments"))
        counts_df = counts_df.withColumn("run_number", lit(run_number))
        append_to_table(counts_df, warehouse, tables.REPLAYED_COUNTS, STATE_ON_HEAP)
    return warehouse.read(tables.REPLAYED_COUNTS)


LATE_ROWS_IN_WINDOWS_SQL = f"""{STORED_CTES}, numbered AS (
    SELECT *, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
        1 + (kafka_timestamp >= '2025-03-10')::INT + (kafka_timestamp >= '2025-03-11')::INT AS run
    FROM timed
), marks AS (
    SELECT run, max(max(event_time)) OVER (ORDER BY run) - INTERVAL 5 MINUTE AS mark
    FROM numbered GROUP BY run
), counted AS (
    SELECT window_end, count(*) AS transaction_count
    FROM numbered n ANTI JOIN marks m ON m.run < n.run AND window_end <= mark
    WHERE window_end <= (FROM watermark) GROUP BY ALL
)
SELECT window_end - INTERVAL 1 MINUTE AS window_start, *,
    (SELECT min(run) FROM marks WHERE mark >= window_end) AS run_number
FROM counted"""


def watermarked_windows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Report the watermark and number of closed windows per micro-batch of the count replay."""
    warehouse = Warehouse(spark, root)
    late_rows_in_windows(spark, data_dir, warehouse.root)
    progress_df = progress.read_batch_progress(warehouse).filter(
        col("table") == tables.REPLAYED_COUNTS.name
    )
    return progress_df.selectExpr(
        "batch_id",
        "input_rows",
        "watermark",
        "state_rows_written AS minutes_updated",
        "state_rows_removed AS minutes_closed",
    )


def repair_window_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill the stored per-minute counts with payments that were dropped as late.

    The streaming sink is append-only, so its windows are first copied to a table that supports
    upserts. Returns the corrected windows. The repair is idempotent, so a rerun returns no rows.
    """
    warehouse = Warehouse(spark, root)
    streamed_counts_df = late_rows_in_windows(spark, data_dir, warehouse.root).drop(
        "run_number"
    )
    counts_table = warehouse.versioned(
        tables.REPAIRED_COUNTS, streamed_counts_df.schema
    )
    counts_table.upsert(
        streamed_counts_df.join(counts_table.read(), "window_start", "left_anti")
    )

    recomputed_counts_df = windows.tumbling_count(Inputs(spark, data_dir).payments())
    corrections_df = materialize(
        lateness.count_corrections(counts_table.read(), recomputed_counts_df)
    )
    counts_table.upsert(corrections_df)
    return corrections_df


REPAIR_WINDOW_COUNTS_SQL = f"""{STORED_CTES}
SELECT window_start, m.window_end, coalesce(s.transaction_count, 0) AS stored_count,
    m.transaction_count, if(s.transaction_count IS NULL, 'INSERT', 'UPDATE') AS change_type
FROM minutes m LEFT JOIN ({LATE_ROWS_IN_WINDOWS_SQL}) s USING (window_start)
WHERE m.transaction_count <> stored_count"""


def late_rows_in_join(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    restarts: Sequence[datetime] = RESTARTS,
) -> DataFrame:
    """Replay the watchlist join across restarts, dropping late payments and backdated entries.

    Each batch filters on the previous batch's watermark, so no rows are dropped until the third
    run. Dropped rows are reported in the `late_payments` and `late_entries` progress counters.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    payments_df = with_event_time(inputs.payments()).select(
        *KAFKA_POSITION_COLUMNS,
        "transaction_id",
        "card_number",
        "event_time",
        "kafka_timestamp",
    )
    watchlist_df = inputs.watchlist().select(
        "watchlist_id", "effective_from", "ingestion_timestamp"
    )
    replay = Replay(
        warehouse.path("landing.replayed_matches"),
        restarts,
        payments=Feed(payments_df, "kafka_timestamp"),
        entries=Feed(watchlist_df, "ingestion_timestamp"),
    )
    table = tables.REPLAYED_MATCHES
    group_keys = ("run_number", "transaction_id", "watchlist_id")
    matches_table = warehouse.versioned(
        table, "run_number int, transaction_id string, watchlist_id string"
    )

    def write_batch(matches: DataFrame, batch_id: int) -> None:
        matches_table.append(
            matches.withColumn("run_number", lit(batch_id + 1)), batch_id
        )

    for _ in replay.runs():
        streams = replay.stream("payments"), replay.stream("entries")
        match_streams(warehouse, table, *streams, MatchConfig(), write_batch)
    return (
        matches_table.read().groupBy(*group_keys).agg(count("*").alias("match_count"))
    )


LATE_ROWS_IN_JOIN_SQL = f"""{STORED_CTES}, paid AS (
    SELECT *,
        1 + (kafka_timestamp >= '2025-03-10')::INT + (kafka_timestamp >= '2025-03-11')::INT AS run
    FROM payments
), listed AS (
    SELECT *, 1 + (ingestion_timestamp >= '2025-03-10')::INT
        + (ingestion_timestamp >= '2025-03-11')::INT AS run
    FROM watchlist WHERE watchlist_id IS NOT NULL
), cutoff AS (
    SELECT date_trunc('millisecond', min(latest)) - INTERVAL 5 MINUTE
    FROM (SELECT max(event_time) AS latest FROM paid WHERE run = 1
          UNION ALL SELECT max(effective_from) FROM listed WHERE run = 1)
    HAVING count(latest) = 2
)
SELECT greatest(paid.run, listed.run) AS run_number, transaction_id, watchlist_id,
    count(*) AS match_count
FROM paid JOIN listed ON card_number = watchlist_id
WHERE (paid.run = 3 AND event_time <= (FROM cutoff)) IS NOT TRUE
    AND (listed.run = 3 AND effective_from <= (FROM cutoff)) IS NOT TRUE
GROUP BY ALL"""


def join_state(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Report late rows dropped and total rows in state for each run of the watchlist join replay."""
    warehouse = Warehouse(spark, root)
    late_rows_in_join(spark, data_dir, warehouse.root)
    progress_df = progress.read_batch_progress(warehouse).filter(
        col("table") == tables.REPLAYED_MATCHES.name
    )
    return progress_df.selectExpr(
        "int(batch_id + 1) AS run_number",
        "aggregate(map_values(counters), 0L, (so_far, rows) -> so_far + rows) AS input_rows",
        "counters.late_payments",
        "counters.late_entries",
        "sum(counters.kept_payments) OVER (ORDER BY batch_id) AS payments_held",
        "sum(counters.kept_entries) OVER (ORDER BY batch_id) AS entries_held",
    )


def dual_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report both feeds' watermarks after each arrival hour, and which feed is lagging.

    The join uses the minimum of the two, so an idle watchlist feed stalls the join's watermark.
    """
    inputs = Inputs(spark, data_dir)
    return lateness.watermark_progress(inputs.payments(), inputs.watchlist())


DUAL_WATERMARK_SQL = f"""{STORED_CTES}, arrivals AS (
    SELECT date_trunc('hour', kafka_timestamp) AS arrival_hour, event_time FROM payments
    UNION ALL BY NAME
    SELECT date_trunc('hour', ingestion_timestamp) AS arrival_hour, effective_from FROM watchlist
), marks AS (
    SELECT DISTINCT arrival_hour, max(event_time) OVER w - INTERVAL 5 MINUTE AS payment_watermark,
        max(effective_from) OVER w - INTERVAL 5 MINUTE AS watchlist_watermark
    FROM arrivals WINDOW w AS (ORDER BY arrival_hour)
)
SELECT *,
    CASE WHEN watchlist_watermark < payment_watermark THEN watchlist_watermark
        WHEN watchlist_watermark >= payment_watermark THEN payment_watermark END AS joint_watermark,
    CASE WHEN watchlist_watermark < payment_watermark THEN 'WATCHLIST'
        WHEN watchlist_watermark >= payment_watermark THEN 'PAYMENTS' END AS held_by
FROM marks"""


def watermark_delay_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments the per-minute aggregation would drop at each of six watermark delays.

    Quantifies the trade-off: a longer delay drops fewer payments but increases output latency.
    """
    return lateness.lateness_backtest(Inputs(spark, data_dir).payments())


WATERMARK_DELAY_BACKTEST_SQL = f"""{STORED_CTES}, judged AS (
    SELECT date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
        max(event_time) OVER (ORDER BY silver_ingestion_timestamp
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS reached
    FROM timed
), delays AS (
    SELECT unnest([1, 5, 15, 60, 360, 1440]) AS delay_minutes,
        (SELECT count(*) FROM timed) AS timed_rows
)
SELECT delay_minutes, timed_rows, count(window_end) AS lost_rows,
    count(DISTINCT window_end) AS affected_windows, lost_rows / nullif(timed_rows, 0) AS lost_share
FROM delays LEFT JOIN judged ON reached - window_end >= to_minutes(delay_minutes)
GROUP BY delay_minutes, timed_rows"""
