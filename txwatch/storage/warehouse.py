"""Manage named tables and their job checkpoints under a single storage root."""

import json
import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce
from hashlib import sha256
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, timestamp_millis
from pyspark.sql.types import StructField, StructType

from txwatch.session import shuffle_partitions
from txwatch.storage.files import HadoopFileSystem
from txwatch.storage.scratch import scratch_folder
from txwatch.storage.versioned import BucketSpec, VersionedTable

_LOG = logging.getLogger(__name__)

_MAX_BUCKETS = 1024


@dataclass(frozen=True)
class Table:
    """A table's name (`layer.table`), description and storage options.

    Attributes:
        key: the upsert key columns.
        bucket_by: the column to hash-partition by, for efficient lookups.
        is_derived: whether a pipeline rebuild recreates the table.
        grows: whether later writes may add columns (additive schema evolution).
    """

    name: str
    comment: str
    key: tuple[str, ...] = ()
    bucket_by: str | None = None
    is_derived: bool = False
    grows: bool = False

    @property
    def layer(self) -> str:
        return self.name.partition(".")[0]

    @property
    def sql_name(self) -> str:
        return self.name.replace(".", "_")


class Warehouse:
    """Tables stored at `<root>/<layer>/<table>`. The default root is deleted with the session.

    Tables must stay consistent with their checkpoints, so move or expire the root as a whole. After
    a rebuild, derived tables and their checkpoints are stored under `<root>/rebuilds/<name>`.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, rebuild: dict | None = None
    ) -> None:
        root = root or scratch_folder(spark)
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.qualified(root)
        self._unfinished_rebuild = rebuild

    def __contains__(self, table: Table) -> bool:
        return bool(self._definitions(table))

    def tables(self) -> list[Table]:
        """List all tables created in this warehouse."""
        paths = self.files.glob(f"{self.root}/meta/tables/*/*.json")
        specs = (self.files.read_json(path)["table"] for path in paths)
        unique_tables = dict.fromkeys(
            Table(**spec | {"key": tuple(spec["key"])}) for spec in specs
        )
        return [table for table in unique_tables if table in self]

    def path(self, name: str) -> str:
        """Resolve a dotted name to a directory under the root."""
        return f"{self.root}/{name.replace('.', '/')}"

    def folder(self, table: Table, meta: str | None = None) -> str:
        """Return a table's data directory, or its `meta` metadata directory (e.g. checkpoints)."""
        rebuild = table.is_derived and self.last_rebuild()
        base_dir = f"{self.root}/rebuilds/{rebuild['name']}" if rebuild else self.root
        relative_path = (
            f"meta/{meta}/{table.name}" if meta else table.name.replace(".", "/")
        )
        return f"{base_dir}/{relative_path}"

    def pinned(
        self, name: str, default_factory: Callable[[], Any], of: Table | None = None
    ) -> Any:
        """Return the value pinned under `name`, computing and persisting it on first use.

        The value is scoped to the table `of` if given, otherwise to the warehouse.
        """
        path = f"{self.folder(of, 'pins') if of else self.path('meta')}/{name}.json"
        if self.files.exists(path):
            return self.files.read_json(path)
        value = default_factory()
        self.files.create_json(path, value)
        return value

    def declare(
        self, table: Table, schema: StructType, versioned: bool = False
    ) -> dict:
        """Register a table's schema on first use and enforce it on later calls.

        The only change allowed is appending columns, and only if `table.grows` is set.
        """
        new_schema = StructType(
            [StructField(f.name, f.dataType) for f in schema]
        ).toNullable()
        if table in self:
            definition = self._definition(table)
            stored_schema = StructType.fromJson(definition["schema"])
            if stored_schema == new_schema:
                return definition
            if not table.grows or new_schema[: len(stored_schema)] != stored_schema:
                raise ValueError(
                    f"{table.name} is stored as {stored_schema.simpleString()}, not {new_schema.simpleString()}"
                )
        definition = {
            "table": asdict(table),
            "versioned": versioned,
            "buckets": min(shuffle_partitions(self.spark), _MAX_BUCKETS),
            "schema": new_schema.jsonValue(),
        }
        self.files.create_json(
            f"{self.folder(table, 'tables')}/{len(new_schema):06d}.json", definition
        )
        return definition

    def versioned(self, table: Table, schema: StructType | str) -> VersionedTable:
        """Open or create a versioned table for batch appends, overwrites and upserts."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        return self._versions_of(table, self.declare(table, schema, versioned=True))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return its new contents."""
        target = self.versioned(table, df.schema)
        target.replace(df)
        return target.read()

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert `df` by key and return the full table."""
        target = self.versioned(table, df.schema)
        target.upsert(df)
        return target.read()

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot."""
        definition = self._definition(table)
        versioned_table = self._versions_of(table, definition)
        if definition["versioned"]:
            return versioned_table.read()
        appended_df = self.spark.read.schema(versioned_table.schema).parquet(
            self.folder(table)
        )
        if rewrites := versioned_table.versions():
            return versioned_table.read().union(
                appended_df.filter(_written_after(rewrites[-1]))
            )
        return appended_df

    def stream(self, table: Table, bytes_per_batch: int | None = None) -> DataFrame:
        """Stream the rows appended to a table, excluding those retained by `rewrite`.

        All new data is read in one micro-batch unless `bytes_per_batch` limits the batch size.
        """
        definition = self._definition(table)
        folder = self.folder(table)
        versioned_table = self._versions_of(table, definition)
        reader = self.spark.readStream.schema(versioned_table.schema)
        if bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        if definition["versioned"]:
            df = reader.parquet(
                f"{folder}/version=*/write=*-part", recursiveFileLookup=True
            )
            rewritten_at = self.files.newest_change(
                f"{folder}/version=*/write=*-full/*"
            )
        else:
            df = reader.parquet(folder)
            rewritten_at = max(versioned_table.versions(), default=0)
        return df.filter(_written_after(rewritten_at)) if rewritten_at else df

    def rewrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table with `df` while its job is stopped. The job can resume afterwards.

        Downstream streaming jobs must be caught up, since they never read the rewritten rows.
        """
        definition = self._definition(table)
        target = self._versions_of(table, definition)
        # For a streaming sink, a rewrite's version is the latest mtime of the files it supersedes.
        latest_mtime = self.files.newest_change(f"{self.folder(table)}/part-*")
        if definition["versioned"] or latest_mtime <= max(
            target.versions(), default=-1
        ):
            target.amend(df)
        else:
            target.replace(df, latest_mtime)

    def rewritten_folder(self, table: Table) -> str | None:
        """Return the Parquet directory of a streaming sink table's latest `rewrite`, if any."""
        return self._versions_of(table, self._definition(table)).replacement_folder()

    def last_rebuild(self) -> dict | None:
        """Return the `name` and `settings` of the rebuild that produced the derived tables."""
        if self._unfinished_rebuild:
            return self._unfinished_rebuild
        manifest_paths = self.files.glob(f"{self.root}/meta/rebuilds/*.json")
        return self.files.read_json(manifest_paths[-1]) if manifest_paths else None

    @contextmanager
    def rebuilding(self, settings: dict) -> Iterator[Self]:
        """Yield this warehouse without its derived tables, and swap in the rebuilt ones on success.

        Readers see the old tables until the block completes. A failed rebuild is resumed by the
        next attempt with the same settings.
        """
        sequence_number = (
            f"{len(self.files.glob(f'{self.root}/meta/rebuilds/*.json')):06d}"
        )
        digest = sha256(json.dumps(settings).encode()).hexdigest()[:12]
        rebuild = {"name": f"{sequence_number}-{digest}", "settings": settings}
        yield Warehouse(self.spark, self.root, rebuild)
        self.files.create_json(
            f"{self.root}/meta/rebuilds/{sequence_number}.json", rebuild
        )

    def row_counts(
        self, tables: Mapping[tuple[str, ...], Table], *labels: str
    ) -> DataFrame:
        """Return each table's `row_count`, with its key in `tables` as columns named `labels`."""
        counts = (
            self.read(tables[key]).agg(*map(lit, key), count("*")) for key in tables
        )
        return reduce(DataFrame.union, counts).toDF(*labels, "row_count")

    def create_views(self) -> None:
        """Register each table's current snapshot as a temp view, e.g. `gold.x` as `gold_x`."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table.sql_name)

    def publish(self, database: str) -> None:
        """Register external tables in the Spark catalog, e.g. `gold.x` as `<database>.gold_x`.

        Only tables that can be read as a plain Parquet directory are supported: append-only tables
        and fully overwritten ones. Publish again after each overwrite.
        """
        sql = self.spark.sql
        sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_string_literal(self.root)}"
        )
        for table in self.tables():
            definition = self._definition(table)
            name = f"{database}.{table.sql_name}"
            versioned_table = self._versions_of(table, definition)
            if not definition["versioned"]:
                folder = None if versioned_table.versions() else self.folder(table)
            elif table.key or table.grows or table.bucket_by:
                folder = None
            else:
                append_only_dir = (
                    None if versioned_table.superseded_folders() else self.folder(table)
                )
                folder = versioned_table.replacement_folder() or append_only_dir
            if folder and self.files.exists(folder):
                location = f"LOCATION {_sql_string_literal(folder)}"
                sql(
                    f"CREATE TABLE IF NOT EXISTS {name} ({versioned_table.schema.toDDL()}) USING parquet "
                    f"OPTIONS (recursiveFileLookup {definition['versioned']}) "
                    f"COMMENT {_sql_string_literal(table.comment)} {location}"
                )
                sql(f"ALTER TABLE {name} SET {location}")
            elif self.spark.catalog.tableExists(name):
                _LOG.warning(
                    "%s is out of date; read %s through the warehouse", name, table.name
                )

    def superseded_paths(self) -> list[str]:
        """List files and directories no table uses any more. The warehouse never deletes them."""
        rebuild = self.last_rebuild()
        active_dir = rebuild and f"{self.root}/rebuilds/{rebuild['name']}"
        paths = [
            path
            for path in self.files.glob(f"{self.root}/rebuilds/*")
            if path != active_dir
        ]
        for table in self.tables():
            definition = self._definition(table)
            versioned_table = self._versions_of(table, definition)
            paths += (
                versioned_table.superseded_folders()
                + versioned_table.abandoned_folders()
            )
            if not definition["versioned"] and (rewrites := versioned_table.versions()):
                paths += self.files.glob(
                    f"{self.folder(table)}/part-*", written_until=rewrites[-1]
                )
            if rebuild and table.is_derived:
                paths += self.files.glob(f"{self.path(table.name)}{{,_rewritten}}")
        return paths

    def _definitions(self, table: Table) -> list[str]:
        return self.files.glob(f"{self.folder(table, 'tables')}/*.json")

    def _definition(self, table: Table) -> dict:
        if not (definition_paths := self._definitions(table)):
            raise LookupError(f"No job has created {table.name} under {self.root}")
        return self.files.read_json(definition_paths[-1])

    def _versions_of(self, table: Table, definition: dict) -> VersionedTable:
        """A table that is written in versions, or the rewrites of one that a stream appends to."""
        folder = self.folder(table) + ("" if definition["versioned"] else "_rewritten")
        buckets = (
            BucketSpec(table.bucket_by, definition["buckets"])
            if table.bucket_by
            else None
        )
        schema = StructType.fromJson(definition["schema"])
        return VersionedTable(self.spark, folder, schema, table.key, buckets)


def _written_after(timestamp_ms: int) -> Column:
    return col("_metadata.file_modification_time") > timestamp_millis(lit(timestamp_ms))


def _sql_string_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
