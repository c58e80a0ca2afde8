"""Skew-aware joins for data in which one customer, card or device accounts for many of the rows."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    map_from_arrays,
    min_by,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    xxhash64,
)

from txwatch.schemas import KAFKA_POSITION_COLUMNS
from txwatch.session import shuffle_partitions

SaltColumns = Sequence[Column | str]

# Session config: a key with fewer rows than this is not worth salting.
MIN_HOT_ROWS = "spark.txwatch.skew.minHotRows"
_DEFAULT_MIN_HOT_ROWS = 30_000
# A low estimate of a row's stored size, used to bound a table's row count from its size in bytes.
_BYTES_PER_ROW = 8

# Bounds what `sample_rows` collects, and therefore everything that is broadcast from it.
_MAX_TASKS = 4096
# Hot key splits are smaller than a task's share, since they are assigned to tasks at random.
_PIECES_PER_TASK = 4
# More samples make the splits more even.
DRAWS_PER_PIECE = 8
# Rows are picked from a small initial sample that still holds about this many rows of any hot key.
_SAMPLED_PER_HOT_KEY = 300


def min_hot_rows(spark: SparkSession) -> int:
    """Return the row count that a key must exceed before it can be treated as hot."""
    return int(spark.conf.get(MIN_HOT_ROWS, str(_DEFAULT_MIN_HOT_ROWS)))


def key_hash(keys: Sequence[str]) -> Column:
    """Hash zero or more key columns into a single 64-bit value."""
    return xxhash64(lit(0), *keys)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key with more than a task's share of the rows to its salt count."""
    return (
        hot_keys_from_sample(sample_rows(rows, keys), rows.sparkSession)
        if may_be_skewed(rows)
        else {}
    )


def may_be_skewed(rows: DataFrame) -> bool:
    """Return whether the estimated size is large enough for any key to be hot."""
    return _estimated_bytes(rows) > min_hot_rows(rows.sparkSession) * _BYTES_PER_ROW


def sample_rows(
    rows: DataFrame, keys: Sequence[str], *extra_columns: Column
) -> pa.Table:
    """Sample 32 rows per task, each with its `key` hash, `extra_columns` and weight in `rows`.

    Runs one narrow scan. The sample only affects how work is partitioned, never the result.
    """
    spark = rows.sparkSession
    fraction = min(1.0, _SAMPLED_PER_HOT_KEY / min_hot_rows(spark))
    sample_size = _task_count(spark) * _PIECES_PER_TASK * DRAWS_PER_PIECE
    return (
        rows.sample(fraction, seed=1)
        .select(struct(key_hash(keys).alias("key"), *extra_columns).alias("draw"))
        # Spark adds the partition index to a seed, so keep this one far from the sampling seed.
        .withColumn("ticket", rand(seed=2**40))
        .groupBy(floor(col("ticket") * sample_size))
        .agg(
            min_by("draw", "ticket").alias("draw"),
            (F.count("*") / fraction).alias("rows"),
        )
        .select("draw.*", "rows")
        .toArrow()
    )


def hot_keys_from_sample(draws: pa.Table, spark: SparkSession) -> dict[int, int]:
    """Map each hot key's hash to its salt count, given the output of `sample_rows`."""
    estimated_counts: Counter[int] = Counter()
    for row in draws.select(["key", "rows"]).to_pylist():
        estimated_counts[row["key"]] += row["rows"]
    rows_per_task = estimated_counts.total() / _task_count(spark)
    threshold = max(rows_per_task, min_hot_rows(spark))
    return {
        key: ceil(_PIECES_PER_TASK * count / rows_per_task)
        for key, count in estimated_counts.items()
        if count > threshold
    }


def is_broadcastable(rows: DataFrame, multiplier: int = 1) -> bool:
    """Whether the rows, as Spark sizes them, fit `autoBroadcastJoinThreshold` so many times."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(rows) * multiplier <= threshold


def salts_per_key(hot: Mapping[int, int], keys: Sequence[str]) -> Column:
    """Look up the salt count for a row's key in the result of `find_hot_keys`, defaulting to one."""
    if not hot:
        return lit(1)
    salt_counts = map_from_arrays(
        lit(list(hot)).cast("array<bigint>"), lit(list(hot.values()))
    )
    return coalesce(try_element_at(salt_counts, key_hash(keys)), lit(1))


def row_identity_columns(rows: DataFrame) -> SaltColumns:
    """Return salt columns for rows with no ID: all columns, plus the partition ID for duplicates."""
    return [*rows.columns, spark_partition_id()]


def with_salt(
    rows: DataFrame,
    salts: Column | int,
    spread_by: SaltColumns = KAFKA_POSITION_COLUMNS,
) -> DataFrame:
    """Add a `salt` column. It is a hash of `spread_by`, so it is deterministic on task retries."""
    return rows.withColumn("salt", pmod(xxhash64(*spread_by), salts).cast("int"))


def replicate_per_salt(rows: DataFrame, salts: Column | int) -> DataFrame:
    """Replicate each row once per `salt`, so that it joins each matching salted row exactly once."""
    return rows.withColumn(
        "salt", explode(sequence(lit(0), lit(salts).cast("int") - 1))
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: SaltColumns = KAFKA_POSITION_COLUMNS,
    skew_from: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Equi-join facts, which may have hot keys, with a dimension table of any size.

    Spark broadcasts a dimension that it estimates to be small. Otherwise both sides are shuffled,
    with only the hot keys salted to minimize replication of the dimension.

    Args:
        how: inner, left, left_semi or left_anti.
        spread_by: columns hashed into the salt; they should distinguish facts with the same key.
        skew_from: a table containing the facts, to sample for hot keys. A stream cannot be
            sampled, so without one it relies on adaptive execution to split its partitions.
        may_broadcast: if false, neither side is broadcast through the driver, however small.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat unmatched rows of a salted dimension"
        )
    keys = [on] if isinstance(on, str) else list(on)
    sample_source = facts if skew_from is None else skew_from
    skip_salting = sample_source.isStreaming or (
        may_broadcast and is_broadcastable(dimension)
    )
    hot_keys = {} if skip_salting else find_hot_keys(sample_source, keys)
    if not may_broadcast:
        dimension = dimension.hint("merge")
    if not hot_keys:
        return facts.join(dimension, keys, how)
    salts = salts_per_key(hot_keys, keys)
    salted_facts = with_salt(facts, salts, spread_by)
    return salted_facts.join(
        replicate_per_salt(dimension, salts), [*keys, "salt"], how
    ).drop("salt")


def join_many_to_many(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: SaltColumns = KAFKA_POSITION_COLUMNS,
    skew_from: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Run an inner or left `join_dimension` with a table that may have hot keys of its own.

    Hot keys in `table` are salted, and the matching facts are replicated once per salt.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A {how} join cannot be dealt into shares")
    join = partial(
        join_dimension,
        spread_by=spread_by,
        skew_from=skew_from,
        may_broadcast=may_broadcast,
    )
    hot_keys = (
        {} if may_broadcast and is_broadcastable(table) else find_hot_keys(table, keys)
    )
    if not hot_keys:
        return join(facts, table, keys, how)
    salts = salts_per_key(hot_keys, keys)
    replicated_facts, sample_source, salted_table = (
        df.withColumnRenamed("salt", "share")
        for df in (
            replicate_per_salt(facts, salts),
            replicate_per_salt(facts if skew_from is None else skew_from, salts),
            with_salt(table, salts, row_identity_columns(table)),
        )
    )
    matched = join(
        replicated_facts, salted_table, [*keys, "share"], skew_from=sample_source
    ).drop("share")
    if how == "inner":
        return matched
    unmatched = join(facts, table.select(*keys).distinct(), keys, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def _task_count(spark: SparkSession) -> int:
    return min(shuffle_partitions(spark), _MAX_TASKS)


def _estimated_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
