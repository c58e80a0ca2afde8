"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    max_by,
    struct,
)

from txwatch.operators.skew import MIN_HOT_ROWS, join_dimension
from txwatch.session import default_settings
from txwatch.storage.scratch import materialize

# A task's intermediate arrays use tens of times as much memory as the input text.
BLOCK_BYTES = 4 << 20

_LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # An executor keeps off-heap buffers several times this size.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES * 7 // 8),
}
# A row can hold a whole document, so the hot-key threshold is much lower than for payments.
_SKEW_SALTING_CONF = {MIN_HOT_ROWS: "200"}


def text_of(column: Column | str) -> Column:
    """Normalize a text column: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of at most `limit` bytes. An oversized row gets its own block."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > limit:
            middle = batch.num_rows // 2
            yield from split_into_blocks(
                [batch.slice(0, middle), batch.slice(middle)], limit
            )
        elif batch.num_rows:
            yield batch
            # Arrow's allocator would otherwise retain the memory freed while processing a block.
            pa.default_memory_pool().release_unused()


def apply_arrow_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    limit: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to `columns` as an Arrow UDF, one block at a time."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in split_into_blocks(
            map(pa.RecordBatch.from_struct_array, batches), limit
        ):
            yield func(*block.columns)

    aliased_columns = (
        column.alias(f"argument_{i}") for i, column in enumerate(columns)
    )
    return arrow_udf(compute, return_type)(struct(*aliased_columns))


def cache_per_worker[T](
    spark: SparkSession, build: Callable[[str], T], source: str
) -> Callable[[], T]:
    """Broadcast `source` and return a getter that caches `build(source)` per Python worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build


def settle(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared scratch space and clean up its upstream shuffle files."""
    with default_settings(df.sparkSession, _LOW_RESOURCE_CONF):
        return materialize(df)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    by: str,
) -> DataFrame:
    """Join to a lookup table of any size, salting hot keys with the `by` column."""
    with default_settings(df.sparkSession, _SKEW_SALTING_CONF):
        return join_dimension(df, lookup_df, on, how, spread_by=[by])


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Drop null ids and keep the row with the greatest `content_column` value for each id.

    Eagerly checks for duplicate ids to avoid shuffling the content when there are none.
    """
    df = df.filter(isnotnull(id_column))
    if df.groupBy(col(id_column).alias("id")).count().filter("count > 1").isEmpty():
        return df
    max_row = max_by(struct("*"), struct(content_column)).alias("chosen")
    return df.groupBy(col(id_column).alias("id")).agg(max_row).select("chosen.*")


def select_document_texts(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select `doc_id` and `text`, applying `text_of` and then `deduplicate_by_id`."""
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"), text_of(text_column).alias("text")
    )
    return deduplicate_by_id(texts, "doc_id", "text")
