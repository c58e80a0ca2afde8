"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from txwatch.session import is_local
from txwatch.storage.files import HadoopFileSystem

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application."""
    base_dir = (
        spark.conf.get(_CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="txwatch-"))
        base_dir = spark.sparkContext.getCheckpointDir()
    return HadoopFileSystem(spark, base_dir).make_temporary_folder(base_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to scratch space and return a scan of the result.

    This truncates lineage like a checkpoint, and also gives downstream steps column pruning and
    accurate size statistics for choosing a join strategy.
    """
    path = f"{scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_partitions(
    rows: DataFrame, partition_id: Column, num_partitions: int
) -> Iterator[DataFrame]:
    """Materialize the rows and yield a DataFrame per `partition_id` in `range(num_partitions)`.

    The input is computed once, and each DataFrame scans only its own partition's files.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    partitioned_df = rows.withColumn("part", partition_id).hint("rebalance", "part")
    partitioned_df.write.partitionBy("part").parquet(path)
    fs = HadoopFileSystem(spark, path)
    for partition_dir in (f"{path}/part={part}" for part in range(num_partitions)):
        reader = spark.read.schema(rows.schema)
        yield (
            reader.parquet(partition_dir)
            if fs.exists(partition_dir)
            else reader.parquet()
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed.

    Unlike `materialize`, this leaves no files behind, so it is safe to use in every micro-batch.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
