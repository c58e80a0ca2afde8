"""Group equal hashes across all documents, then regroup the results (findings) by document.

A corpus has as many windows or shingles as words, and one Spark row for each would be several times
the size of the text. Records are therefore shuffled in packed rows: one row holds everything that a
block of documents sends to one bucket. `Records` is an int64 matrix with one row per field.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from txwatch.llm.arrays import splitmix64, runs
from txwatch.llm.frames import BLOCK_BYTES, split_into_blocks, settle
from txwatch.session import shuffle_partitions

Records = np.ndarray

# Session config: approximate number of records a task processes at a time.
RECORDS_PER_BUCKET = "spark.txwatch.llm.recordsPerBucket"
_DEFAULT_RECORDS_PER_BUCKET = 500_000
# Session config: maximum number of buckets a block is partitioned into. Higher bucket counts use
# additional shuffle stages, so that packed rows stay large regardless of corpus size.
FAN_OUT = "spark.txwatch.llm.fanOut"
_DEFAULT_FAN_OUT = 2048
_BUCKETS_PER_TASK = 32

_SHUFFLE_BATCH_SCHEMA = "is_finding boolean, address long, fields int, records binary"


def make_records(*fields: np.ndarray | int) -> Records:
    """Build a record matrix from the given fields. The first field is the key."""
    return np.stack([field.astype(np.int64) for field in np.broadcast_arrays(*fields)])


def compute_key_mask(expected_records: int) -> np.uint64:
    """Return a hash bitmask sized for a collision rate of about one record in a million."""
    return np.uint64((1 << min(64, max(32, expected_records.bit_length() + 20))) - 1)


def match_across_documents(
    docs: DataFrame,
    *,
    emit: Callable[[pa.RecordBatch], Records],
    combine: Callable[[Records], tuple[Records, Records]],
    summarise: Callable[[Records], pa.RecordBatch],
    schema: str,
    expected_records: int,
    finish: Callable[[Records], Records] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group records by hash, then aggregate the findings by document. Runs eagerly.

    Args:
        docs: rows with a unique `doc_id`.
        emit: maps a block to records keyed by hash.
        combine: splits key-sorted records into pending records, which need further merging, and
            findings, which are keyed by document. It runs on every block before the shuffle and on
            every chunk after it, and must leave few records per key, even for hot keys.
        finish: converts the records still pending after the final merge into findings.
        summarise: converts all findings for a set of documents, sorted by key, to rows of `schema`.
    """
    partitioner = _create_partitioner(docs.sparkSession, expected_records)

    def map_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, block_bytes):
            pending, findings = combine(_concat_and_sort_by_key(emit(block)))
            yield partitioner.pack(pending, is_finding=False)
            yield partitioner.pack(findings, is_finding=True)

    def reduce_by_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[Records] = []
        for is_finding, chunk in partitioner.unpack(batches):
            if not is_finding:
                *pending, chunk = combine(_concat_and_sort_by_key(*pending, chunk))
            yield partitioner.pack(chunk, is_finding=True)
        if finish and pending:
            yield partitioner.pack(finish(*pending), is_finding=True)

    def reduce_by_document(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield summarise(
            _concat_and_sort_by_key(
                *(chunk for _, chunk in partitioner.unpack(batches))
            )
        )

    # A retried task must produce the same blocks, as some buckets keep its first attempt's output.
    packed_df = docs.sortWithinPartitions("doc_id").mapInArrow(
        map_documents, _SHUFFLE_BATCH_SCHEMA
    )
    return settle(
        partitioner.deliver(
            partitioner.deliver(packed_df, reduce_by_hash, _SHUFFLE_BATCH_SCHEMA),
            reduce_by_document,
            schema,
        )
    )


def _concat_and_sort_by_key(*parts: Records) -> Records:
    records = np.hstack(parts)
    return records.take(np.argsort(records[0]), axis=1)


@dataclass(frozen=True)
class _BucketPartitioner:
    """Hash-partitions records by key. A packed row's `address` identifies a range of buckets."""

    buckets: int
    spans: tuple[int, ...]
    instalment_size: int
    tasks: int

    def pack(
        self, records: Records, is_finding: bool, span: int | None = None
    ) -> pa.RecordBatch:
        address = splitmix64(records[0]) % self.buckets // (span or self.spans[0])
        # Sorting by the second field and splitting values into byte planes improves compression.
        order = np.argsort(records[1])
        downcast_address = address[order].astype(np.min_scalar_type(self.buckets))
        order = order[np.argsort(downcast_address, kind="stable")]
        address = address[order].astype(np.int64)
        records = records.take(order, axis=1)
        byte_planes = (
            records.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)
        )
        starts, _ = runs(address)
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(part.tobytes())
            for part in np.split(byte_planes, starts, axis=2)[1:]
        ]
        return pa.record_batch(
            {
                "is_finding": np.full(len(starts), is_finding),
                "address": address[starts],
                "fields": np.full(len(starts), len(records), np.int32),
                "records": pa.array(payloads, pa.binary()),
            }
        )

    def unpack(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[bool, Records]]:
        """Deserialize packed rows and yield `(is_finding, records)` in chunks of bounded size."""

        def merge_byte_planes(parts: list[np.ndarray]) -> Records:
            interleaved = np.concatenate(parts, axis=2).transpose(0, 2, 1)
            return np.ascontiguousarray(interleaved).view(np.int64)[..., 0]

        decompress = zstandard.ZstdDecompressor().decompress
        buffers = defaultdict(list)
        sizes = defaultdict(int)
        for packed_row in (row for batch in batches for row in batch.to_pylist()):
            is_finding = packed_row["is_finding"]
            byte_planes = np.frombuffer(decompress(packed_row["records"]), "u1")
            buffers[is_finding].append(byte_planes.reshape(packed_row["fields"], 8, -1))
            sizes[is_finding] += buffers[is_finding][-1].shape[2]
            if sizes[is_finding] >= self.instalment_size:
                del sizes[is_finding]
                yield is_finding, merge_byte_planes(buffers.pop(is_finding))
        while buffers:
            is_finding, parts = buffers.popitem()
            yield is_finding, merge_byte_planes(parts)

    def deliver(
        self, packed_df: DataFrame, reducer: Callable, schema: str
    ) -> DataFrame:
        """Shuffle packed rows to their buckets and apply `reducer` to each bucket."""
        for span, next_span in zip(self.spans, self.spans[1:], strict=False):
            salted_df = packed_df.withColumn("share", spark_partition_id() % span)
            packed_df = self._each(
                salted_df,
                ["address", "share"],
                self._relay(next_span),
                _SHUFFLE_BATCH_SCHEMA,
            )
        return self._each(packed_df, ["address"], reducer, schema)

    def _each(
        self, packed_df: DataFrame, keys: list[str], func: Callable, schema: str
    ) -> DataFrame:
        # Packed rows are small relative to their processing cost, so avoid coalescing partitions.
        return (
            packed_df.repartition(self.tasks, *keys)
            .groupBy(*keys)
            .applyInArrow(func, schema)
        )

    def _relay(self, span: int) -> Callable:
        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for is_finding, chunk in self.unpack(batches):
                yield self.pack(chunk, is_finding, span)

        return repack


def _create_partitioner(
    spark: SparkSession, expected_records: int
) -> _BucketPartitioner:
    """Derive the bucket count from data volume alone, as extra buckets only shrink packed rows."""
    records_per_bucket = int(
        spark.conf.get(RECORDS_PER_BUCKET, str(_DEFAULT_RECORDS_PER_BUCKET))
    )
    fan_out = int(spark.conf.get(FAN_OUT, str(_DEFAULT_FAN_OUT)))
    n_buckets = expected_records // records_per_bucket + 1
    spans = (1,)
    while spans[0] * fan_out < n_buckets:
        spans = (spans[0] * fan_out, *spans)
    n_tasks = max(
        min(shuffle_partitions(spark), 2 * n_buckets), n_buckets // _BUCKETS_PER_TASK
    )
    return _BucketPartitioner(n_buckets, spans, 2 * records_per_bucket, n_tasks)
