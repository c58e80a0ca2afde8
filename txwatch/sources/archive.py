"""Readers for the Parquet archive of recorded feeds, stored payments and customer data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txwatch.schemas import ARCHIVE_SCHEMAS


@dataclass(frozen=True)
class Archive:
    """Reads tables stored at `<folder>/<name>.parquet`, as either a single file or a directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""
        path = f"{self.folder}/{name}.parquet"
        return self.spark.read.schema(ARCHIVE_SCHEMAS[name]).parquet(path)

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream, starting from the beginning."""
        # Use a batch read to fail on a missing table; an unmatched glob would be an empty stream.
        schema = self.read(name).schema
        # The streaming file source accepts a single file only through a glob pattern.
        return self.spark.readStream.schema(schema).parquet(
            f"{self.folder}/{{{name}.parquet}}"
        )
