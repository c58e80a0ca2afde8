"""Pack tokenized documents into as few training sequences as possible, without unnecessary splits.

Only the length histogram is collected to the driver. `packing_plan` builds a plan from it, and each
chunk is assigned a position in that plan by its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from txwatch.llm.arrays import enumerate_groups, offsets
from txwatch.llm.frames import split_into_blocks, cache_per_worker, settle, text_of
from txwatch.llm.packing_plan import SequenceGroup, plan_sequences
from txwatch.llm.tokens import LibraryEncoder, read_tokenizer
from txwatch.session import shuffle_partitions

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)
_MAX_SALTS = 4096


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` within the document, `length`, and
    `ids` as little-endian unsigned 32-bit integers. A null or empty text yields only the end token.
    Every row is treated as a document, even if its id is null or duplicated.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, LibraryEncoder, read_tokenizer(tokenizer_path)
    )

    def chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            encoded = get_encoder().encode(block["text"])
            end_offsets = encoded.offsets.to_numpy()[1:]
            token_ids = np.insert(
                encoded.flatten().to_numpy(), end_offsets, end_id
            ).astype("<u4")
            doc_lengths = np.diff(end_offsets, prepend=0) + 1
            doc_idx, chunk_idx = enumerate_groups(-(-doc_lengths // capacity))
            chunk_lengths = (doc_lengths[doc_idx] - chunk_idx * capacity).clip(
                max=capacity
            )
            chunks = np.split(token_ids, offsets(chunk_lengths)[1:-1])
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": chunk_lengths,
                    "ids": pa.array([chunk.tobytes() for chunk in chunks], pa.binary()),
                }
            )

    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"), text_of(text_column).alias("text")
    )
    return texts.mapInArrow(chunk_documents, _CHUNK_SCHEMA)


def pack(
    chunks: DataFrame, capacity: int, *, small_share: float = 1 / 3, groups: int = 256
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`, replacing those columns if present.

    Args:
        chunks: rows with `doc_id`, `piece` and a `length` from 1 to `capacity`. Evaluated eagerly
            and only once. Chunks that tie on all three columns are placed in arbitrary order.
        small_share: chunks up to this fraction of the capacity count as small and fill the gaps.
        groups: number of size classes that large chunks are rounded to.
    """
    spark = chunks.sparkSession
    chunks = settle(chunks.drop("sequence_id", "offset"))
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in chunks.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    plan = plan_sequences(histogram, int(capacity * small_share) + 1, groups)

    joined = _rank_chunks(chunks).join(
        broadcast(_build_placements(spark, plan)), "length"
    )
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, with the chunks' `doc_ids` and `offsets` for masking."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _rank_chunks(chunks: DataFrame) -> DataFrame:
    """Rank the chunks of each length from 0, using salting because lengths can be skewed."""
    n_salts = min(shuffle_partitions(chunks.sparkSession), _MAX_SALTS)
    salted = chunks.select(
        "length",
        pmod(xxhash64("doc_id", "piece"), lit(n_salts)).alias("salt"),
        struct("*").alias("row"),
    )
    cumulative_window = Window.partitionBy("length").orderBy("salt")
    rank_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select(
            "length",
            "salt",
            (F.sum("count").over(cumulative_window) - col("count")).alias("base"),
        )
    )
    rank_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = col("base") + row_number().over(rank_window) - 1
    return salted.join(rank_offsets, ["length", "salt"]).select(
        "length", "row", rank.alias("rank")
    )


def _build_placements(spark: SparkSession, plan: list[SequenceGroup]) -> DataFrame:
    """Convert the plan to a lookup table from rank ranges to positions in sequence groups."""
    placements = []
    next_rank = Counter()
    sequence_id = 0
    for sequence_group in plan:
        offset = 0
        for length, copies in sequence_group.contents:
            first_rank = next_rank[length]
            next_rank[length] += sequence_group.count * copies
            placements.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += length * copies
        sequence_id += sequence_group.count
    columns = np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return spark.createDataFrame(
        pa.table(dict(zip(_PLACEMENT_COLUMNS, columns, strict=True)))
    )
