"""Replay archived feeds in batches to simulate scheduled runs."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txwatch.session import in_parallel
from txwatch.storage.files import HadoopFileSystem


class Feed(NamedTuple):
    """A feed's DataFrame and the name of its arrival timestamp column."""

    rows: DataFrame
    arrival: str


def split_by_arrival(
    df: DataFrame, arrival_col: str, cuts: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows into batches by arrival time, starting a new batch at each cutoff in `cuts`."""
    batches = []
    for cutoff in sorted(cuts):
        batches.append(df.filter(col(arrival_col) < cutoff))
        df = df.filter(col(arrival_col) >= cutoff)
    return [*batches, df]


class Replay:
    """Writes feeds to a landing directory, one batch per feed per run.

    An empty batch still writes a file, so each run triggers exactly one micro-batch.
    """

    def __init__(
        self, landing_dir: str, cuts: Sequence[datetime], **feeds: Feed
    ) -> None:
        self._spark = next(iter(feeds.values())).rows.sparkSession
        self._files = HadoopFileSystem(self._spark, landing_dir)
        self._folder = landing_dir
        self._cuts = cuts
        self._feeds = feeds

    def runs(self) -> Iterator[int]:
        """Write each run's batches and yield its number: one run per cutoff, plus one for the rest.

        An existing landing directory resumes by repeating its last run, in case that run was
        interrupted. Rows added to the feeds since then trigger one extra run.
        """
        last_run = max(len(self._landed(name)) for name in self._feeds)
        scheduled_runs = len(self._cuts) + 1
        for run_number in range(max(last_run, 1), max(last_run, scheduled_runs) + 1):
            self._land(run_number, is_resumed=bool(last_run))
            yield run_number
        if last_run and not all(
            self._unlanded(name, run_number + 1).isEmpty() for name in self._feeds
        ):
            self._land(run_number + 1, is_resumed=True)
            yield run_number + 1

    def stream(self, name: str) -> DataFrame:
        """Stream a feed's batches from the landing directory."""
        reader = self._spark.readStream.schema(self._feeds[name].rows.schema)
        return reader.parquet(f"{self._folder}/{name}/instalment-*")

    def instalment(self, name: str, run_number: int) -> DataFrame:
        """Read the batch written for a feed in the given run."""
        reader = self._spark.read.schema(self._feeds[name].rows.schema)
        return reader.parquet(f"{self._folder}/{name}/instalment-{run_number}")

    def _land(self, run_number: int, is_resumed: bool) -> None:
        def write_batch(name: str) -> None:
            if is_resumed:
                batch_df = self._unlanded(name, run_number)
            else:
                batch_df = split_by_arrival(*self._feeds[name], self._cuts)[
                    run_number - 1
                ]
            staging_path = f"{self._folder}/{name}/_draft-{uuid4().hex}"
            batch_df.write.parquet(staging_path)
            self._files.commit(
                staging_path, f"{self._folder}/{name}/instalment-{run_number}"
            )

        if pending_feeds := [
            name for name in self._feeds if len(self._landed(name)) < run_number
        ]:
            in_parallel(
                self._spark, *(partial(write_batch, name) for name in pending_feeds)
            )

    def _landed(self, name: str) -> list[str]:
        return self._files.glob(f"{self._folder}/{name}/instalment-*")

    def _unlanded(self, name: str, run_number: int) -> DataFrame:
        expected_df = reduce(
            DataFrame.union,
            split_by_arrival(*self._feeds[name], self._cuts)[:run_number],
        )
        return expected_df.exceptAll(
            self._spark.read.schema(expected_df.schema).parquet(*self._landed(name))
        )
