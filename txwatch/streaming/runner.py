"""Run streaming queries until they catch up, or continuously in a `LiveWarehouse` until stopped.

In both modes, the next run resumes from the checkpoint.
"""

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass
from datetime import timedelta
from threading import Event, Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txwatch.session import (
    SHUFFLE_PARTITIONS_CONF,
    default_settings,
    shuffle_partitions,
)
from txwatch.sources.watchlist_files import bulk_file_listing
from txwatch.storage.warehouse import Table, Warehouse
from txwatch.streaming import progress

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_DEFAULTS = {
    # Unlike the legacy encoding, this one supports data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The time-bounded join keeps days of payments in state, far more than fits on the heap.
    _STATE_STORE_PROVIDER_CONF: f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    # A job that stops after each run would have to replay its changelogs at every start.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    # Keeping an exact row count costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Opt-in session settings. Without its native library, Hadoop spawns a process for each local file
# it creates, and Spark's default checkpoint file manager spawns several more to rename it. These
# settings reduce that overhead and leave checkpoint checksums to Hadoop.
QUICK_LOCAL_CHECKPOINTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# For state that does not grow with input volume, such as one count per open minute window.
STATE_ON_HEAP = {
    _STATE_STORE_PROVIDER_CONF: f"{_STREAMING_PACKAGE}.state.HDFSBackedStateStoreProvider"
}
# For a job that emits nothing when its watermark advances. Expired state is then evicted during
# the next batch, which avoids an extra full state scan in a no-data micro-batch.
NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# A running job lists its input at every trigger, even with no new data. With 33 or more folders,
# Spark would run each poll as a job with a task per folder, whose results far outweigh the listing.
_POLLING_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"}

# Spark retains progress for only a query's last 100 batches, so long runs record it periodically.
_REPORT_INTERVAL_SECONDS = 10

# A query copies the session's settings when it starts, so only one may be starting at a time.
_QUERY_START_LOCK = Lock()

Counters = Mapping[str, int]


@dataclass(frozen=True)
class _Job:
    """A started streaming query and the per-batch counters returned by its handler."""

    warehouse: Warehouse
    table: Table
    query: StreamingQuery
    counters: dict[int, Counters]

    def report(self) -> None:
        progress.record_progress(self.warehouse, self.table, self.query, self.counters)

    def stop(self) -> None:
        self.query.stop()
        self.report()


class LiveWarehouse(Warehouse, AbstractContextManager):
    """A warehouse whose jobs trigger a micro-batch every `interval` until the context exits.

    File sources read their listing settings from the session at each poll, so the polling
    defaults apply for the whole `with` block, unless the session overrides them.
    """

    def __init__(
        self, spark: SparkSession, root: str | None, interval: timedelta
    ) -> None:
        super().__init__(spark, root)
        self.interval = interval
        self.jobs: list[_Job] = []
        self._settings = ExitStack()

    def __enter__(self) -> Self:
        self._settings.enter_context(default_settings(self.spark, _POLLING_SETTINGS))
        self._settings.enter_context(bulk_file_listing(self.spark))
        return self

    def __exit__(self, *_) -> None:
        with self._settings:
            for job in self.jobs:
                job.stop()

    def drain(self) -> None:
        """Block until every job has processed all available data. Raises if one has failed."""
        for job in self.jobs:
            job.query.processAllAvailable()

    def run_until(self, stop_event: Event) -> None:
        """Record job progress until `stop_event` is set. Raises as soon as a job has failed."""
        while not stop_event.wait(
            min(self.interval.total_seconds(), _REPORT_INTERVAL_SECONDS)
        ):
            for job in self.jobs:
                job.report()
                if error := job.query.exception():
                    raise error


def append_to_table(
    stream: DataFrame,
    warehouse: Warehouse,
    table: Table,
    query_conf: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append a stream's new rows to a table exactly once and return the full table.

    `query_conf` holds settings for this query. As with the defaults above, session settings take
    precedence.
    """
    warehouse.declare(table, stream.schema)
    writer = stream.writeStream.format("parquet").option(
        "path", warehouse.folder(table)
    )
    _run_query(writer, warehouse, table, query_conf or {}, {})
    return warehouse.read(table)


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    table: Table,
    handler: Callable[[DataFrame, int], Counters | None],
) -> None:
    """Pass each new micro-batch and its id to `handler`, which maintains `table`.

    A failed batch is replayed with the same id, so `handler` must be idempotent.
    Any counters it returns are recorded with the job's progress.
    """
    batch_counters = {}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_counters[batch_id] = handler(batch, batch_id) or {}

    _run_query(
        stream.writeStream.foreachBatch(process_batch),
        warehouse,
        table,
        {},
        batch_counters,
    )


def _run_query(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    table: Table,
    query_conf: Mapping[str, str],
    batch_counters: dict[int, Counters],
) -> None:
    spark = warehouse.spark
    is_live = isinstance(warehouse, LiveWarehouse)
    if is_live:
        writer = writer.trigger(
            processingTime=f"{warehouse.interval.total_seconds():f} seconds"
        )
    else:
        writer = writer.trigger(availableNow=True)
    writer = writer.queryName(f"{table.name} in {warehouse.root}")
    defaults = {
        SHUFFLE_PARTITIONS_CONF: str(shuffle_partitions(spark)),
        **_DEFAULTS,
        **query_conf,
    }
    with _QUERY_START_LOCK, default_settings(spark, defaults):
        query = writer.start(checkpointLocation=warehouse.folder(table, "checkpoints"))
    job = _Job(warehouse, table, query, batch_counters)
    if is_live:
        warehouse.jobs.append(job)
        return
    try:
        while not query.awaitTermination(_REPORT_INTERVAL_SECONDS):
            job.report()
    finally:
        job.stop()
