"""Read and restore JSON Lines watchlist files in the landing directory."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lit,
    make_valid_utf8,
    regexp_extract,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from txwatch.operators.skew import join_dimension
from txwatch.session import default_settings, shuffle_partitions
from txwatch.storage.files import HadoopFileSystem

# Restored files are split into chunks of at most this many lines so tasks can write in parallel.
_LINES_PER_PART = 1_000_000
# By default, Spark skips new files dated more than a week before the newest file seen.
_MAX_FILE_AGE = "36500d"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def bulk_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing parallelism to avoid launching one task per small file."""
    parallelism = str(shuffle_partitions(spark))
    return default_settings(spark, {_LISTING_PARALLELISM_CONF: parallelism})


def stream_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream `line_text` and `source_file` from `landing_dir`, processing each file once."""
    lines = spark.readStream.option("maxFileAge", _MAX_FILE_AGE).text(
        landing_dir, lineSep="\n", recursiveFileLookup=True
    )
    return lines.select(
        make_valid_utf8("value").alias("line_text"),
        col("_metadata.file_path").alias("source_file"),
    )


def restore_files(lines: DataFrame, landing_dir: str) -> None:
    """Recreate the source files from `watchlist_lines` rows, skipping files that already exist.

    Spark generates its own file names, so the original name is stored in the partition directory:
    `<landing_dir>/file_name=_<name>/part-*`. The underscore stops an empty name being read as null.
    """
    spark = lines.sparkSession
    if HadoopFileSystem(spark, landing_dir).exists(landing_dir):
        with bulk_file_listing(spark):
            part_files = spark.read.format("binaryFile").load(
                landing_dir, recursiveFileLookup=True
            )
        existing = part_files.select(
            file_name("_metadata.file_path").alias("file_name")
        )
        lines = join_dimension(
            lines, existing, "file_name", "left_anti", spread_by=["line_number"]
        )
    chunk_id = floor(col("line_number") / _LINES_PER_PART)
    (
        lines.withColumn("file_name", concat(lit("_"), "file_name"))
        .repartition(shuffle_partitions(spark), "file_name", chunk_id)
        .sortWithinPartitions("file_name", "line_number")
        .select("file_name", "line_text")
        .write.partitionBy("file_name")
        .mode("append")
        .text(landing_dir, lineSep="\n")
    )


def with_file_arrival(lines: DataFrame) -> DataFrame:
    """Add `file_landed_at`, each file's earliest arrival time, to `watchlist_lines` rows."""
    file_arrivals = lines.groupBy("file_name").agg(
        F.min("landed_at").alias("file_landed_at")
    )
    return join_dimension(lines, file_arrivals, "file_name", spread_by=["line_number"])


def file_name(source_file: Column | str) -> Column:
    """Extract the original file name from the path of a directly delivered or restored file."""
    path = _percent_decode(source_file)
    restored_name = regexp_extract(path, "/file_name=(_[^/]*)/[^/]+$", 1)
    return when(
        restored_name != "", _percent_decode(substr(restored_name, lit(2)))
    ).otherwise(substring_index(path, "/", -1))


def _percent_decode(text: Column | str) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
