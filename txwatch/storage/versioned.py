"""Versioned Parquet tables with atomic commits.

Plain Parquet has no atomic overwrite or merge. Each write goes to a hidden staging directory that
is renamed to `version=<number>/write=<id>` on commit. A failed job therefore cannot corrupt the
table, replaying a committed micro-batch is a no-op, and committed files are never modified or
deleted. Like Spark checkpoints, this requires a file system with atomic renames.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from txwatch.operators.skew import (
    is_broadcastable,
    join_dimension,
    row_identity_columns,
)
from txwatch.storage.files import HadoopFileSystem
from txwatch.storage.scratch import materialize

# Readers merge at most this many upserts; the next upsert compacts the table with a full rewrite.
UPSERTS_PER_COMPACTION = 24

_WRITE = re.compile(r".*/version=(\d+)/write=(\d+)-(full|part)")


class BucketSpec(NamedTuple):
    """Hash partitioning on one column, so that point lookups scan only a few files."""

    column: str
    count: int

    def of(self, column: str) -> Column:
        return pmod(xxhash64(column), lit(self.count)).cast("int").alias("bucket")

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add `bucket` and repartition to one task per bucket, so grouping by it won't shuffle."""
        return rows.select("*", self.of(self.column)).repartitionById(
            self.count, "bucket"
        )


class _Commit(NamedTuple):
    version: int
    serial: int
    is_full: bool
    folder: str


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table. If `key` is set, later writes replace rows with the same key.

    Write methods take a target version, such as a micro-batch ID, and are no-ops if it already
    exists. They default to the next version. Rows that still have the `bucket` column from
    `BucketSpec.deal` are written without another shuffle.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    buckets: BucketSpec | None = None
    only_buckets: Sequence[int] | None = None

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return [commit.version for commit in self._writes()]

    def near(self, rows: DataFrame, column: str | None = None) -> Self:
        """Return a copy that reads only the buckets `rows` hash to. Scans `rows` eagerly."""
        if not self.buckets:
            return self
        bucket_rows = (
            rows.select(self.buckets.of(column or self.buckets.column))
            .distinct()
            .collect()
        )
        return replace(self, only_buckets=[row.bucket for row in bucket_rows])

    def unseen(self, rows: DataFrame, before: int) -> DataFrame:
        """Return the rows whose bucketing column value was not stored before version `before`.

        `rows` must be unique on that column.
        """
        if not any(version < before for version in self.versions()):
            return rows
        column = self.buckets.column
        # The stored side is much larger, so reduce it with a semi join before the anti join.
        existing_keys = (
            self.near(rows).read(before).select(column).join(rows, column, "left_semi")
        )
        return rows.join(existing_keys, column, "left_anti")

    def read(self, before: int | None = None, keys_first: bool = False) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version `before`.

        With `keys_first`, large upserts are eagerly semi-joined with the stored keys. The stored
        rows are then shuffled only if many were updated, regardless of how many keys were inserted.
        """
        commits = _active_commits(
            [c for c in self._writes() if before is None or c.version < before]
        )
        if not self.key or len(commits) < 2:
            return self._scan(commits).drop("version")
        updates_df = self._scan(commits[1:])
        if len(commits) > 2:
            latest_version = F.max("version").over(Window.partitionBy(*self.key))
            updates_df = updates_df.withColumn("newest", latest_version).filter(
                "version = newest"
            )
        return self._overlay(self._scan(commits[:1]), updates_df, keys_first)

    def read_version(self, version: int) -> DataFrame:
        """Read only the rows written by the given version."""
        return self._scan([c for c in self._writes() if c.version == version]).drop(
            "version"
        )

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append `rows` to the table."""
        self._write(rows, version, "part")

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with `rows`."""
        self._write(rows, version, "full")

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert `rows` by key, leaving rows with other keys unchanged."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        if len(_active_commits(self._writes())) > UPSERTS_PER_COMPACTION:
            self.replace(self._overlay(self.read(), rows), version)
        else:
            self.append(rows, version)

    def amend(self, rows: DataFrame) -> None:
        """Overwrite the table under its latest version, since its job may need the next number."""
        if commits := self._writes():
            self._commit(rows, commits[-1].version, "full", commits)

    def replacement_folder(self) -> str | None:
        """Return the latest commit's Parquet directory if it was a full overwrite, else None."""
        commits = self._writes()
        return commits[-1].folder if commits and commits[-1].is_full else None

    def superseded_folders(self) -> list[str]:
        """List directories the current snapshot no longer uses, for a retention job to expire."""
        commits = self._writes()
        return [
            commit.folder
            for commit in commits[: len(commits) - len(_active_commits(commits))]
        ]

    def abandoned_folders(self) -> list[str]:
        """List staging directories orphaned by failed writes of versions later committed."""
        committed_dirs = {commit.folder.rpartition("/")[0] for commit in self._writes()}
        staging_dirs = self._files.glob(f"{self.path}/version=*/_draft-*")
        return [
            path for path in staging_dirs if path.rpartition("/")[0] in committed_dirs
        ]

    @cached_property
    def _files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.path)

    def _write(self, rows: DataFrame, version: int | None, commit_type: str) -> None:
        commits = self._writes()
        if version is None:
            version = commits[-1].version + 1 if commits else 0
        if all(commit.version != version for commit in commits):
            self._commit(rows, version, commit_type, commits)

    def _commit(
        self, rows: DataFrame, version: int, commit_type: str, earlier: list[_Commit]
    ) -> None:
        columns = list(map(_quote_identifier, self.schema.names))
        serial = max((commit.serial for commit in earlier), default=-1) + 1
        version_dir = f"{self.path}/version={version}"
        staging_dir = f"{version_dir}/_draft-{uuid4().hex}"
        if not self.buckets:
            writer = rows.select(*columns).write
        elif "bucket" in rows.columns:
            writer = rows.select(*columns, "bucket").write.partitionBy("bucket")
        else:
            bucketed_df = rows.select(*columns, self.buckets.of(self.buckets.column))
            writer = bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket")
        writer.parquet(staging_dir)
        self._files.commit(staging_dir, f"{version_dir}/write={serial}-{commit_type}")

    def _writes(self) -> list[_Commit]:
        matches = map(
            _WRITE.fullmatch, self._files.glob(f"{self.path}/version=*/write=*")
        )
        return sorted(
            _Commit(int(m[1]), int(m[2]), m[3] == "full", m[0]) for m in matches
        )

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        schema = StructType(list(self.schema)).add("version", "long")
        reader = self.spark.read.schema(
            schema.add("bucket", "integer") if self.buckets else schema
        )
        if commits:
            reader = reader.option("basePath", self.path)
        df = reader.parquet(*(commit.folder for commit in commits))
        if self.only_buckets is not None:
            df = df.filter(col("bucket").isin(self.only_buckets))
        return df.select(*map(_quote_identifier, self.schema.names), "version")

    def _overlay(
        self, base_df: DataFrame, updates_df: DataFrame, keys_first: bool = False
    ) -> DataFrame:
        # Wrap the join key in a struct to make the comparison null-safe.
        join_key = struct(*self.key).alias("_key")
        keyed_df = base_df.select("*", join_key)
        updated_keys = updates_df.select(join_key)
        if keys_first and not is_broadcastable(updated_keys):
            updated_keys = materialize(
                updated_keys.join(base_df.select(join_key), "_key", "left_semi")
            )
        unchanged_df = join_dimension(
            keyed_df,
            updated_keys,
            "_key",
            "left_anti",
            spread_by=row_identity_columns(base_df),
        )
        return unchanged_df.select(*self.schema.names).union(
            updates_df.select(*self.schema.names)
        )


def _active_commits(commits: list[_Commit]) -> list[_Commit]:
    last_full_index = max(
        (i for i, commit in enumerate(commits) if commit.is_full), default=0
    )
    return commits[last_full_index:]


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
