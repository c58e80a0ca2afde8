"""Tests for table storage: idempotent replays, atomic writes and catalog publishing."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from tests.builders import create_dataframe, payment
from tests.comparison import rows
from txwatch.storage import versioned
from txwatch.storage.scratch import materialize, scratch_folder
from txwatch.storage.warehouse import Table, Warehouse
from txwatch.streaming.runner import append_to_table

SCHEMA = "key string, value int"
KEYED_TABLE = Table("silver.keyed", "Values by key", ("key",))
OVERWRITE_TABLE = Table("gold.whole", "A customer's table that is replaced whole")
STREAMING_TABLE = Table("bronze.streamed", "A table that a stream appends to")


@pytest.fixture
def frame(spark):
    return lambda *values: create_dataframe(spark, values, SCHEMA).coalesce(1)


def test_upsert_replaces_all_rows_for_matching_keys_only(warehouse, frame):
    warehouse.upsert(
        KEYED_TABLE, frame(("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4))
    )
    warehouse.upsert(KEYED_TABLE, frame(("a", 5), ("c", 6)))
    current_df = warehouse.upsert(KEYED_TABLE, frame(("c", 7), (None, 8)))
    assert rows(current_df) == [("a", 5), ("b", 3), ("b", 3), ("c", 7), (None, 8)]


def test_append_is_idempotent_per_version(warehouse, frame):
    table = warehouse.versioned(OVERWRITE_TABLE, SCHEMA)
    for version, value in [(0, 1), (1, 2), (1, 3)]:
        table.append(frame(("a", value)), version)
    assert rows(table.read()) == [("a", 1), ("a", 2)]
    assert rows(table.read(before=1)) == [("a", 1)]


def test_failed_write_leaves_table_unchanged(warehouse, frame):
    table = warehouse.versioned(OVERWRITE_TABLE, SCHEMA)
    table.replace(frame(("a", 1)))
    failing_df = frame(("b", 2)).withColumn(
        "value", raise_error(col("key")).cast("int")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert rows(table.read()) == [("a", 1)]
    table.replace(frame(("c", 3)))
    assert rows(table.read()) == [("c", 3)]
    assert [Path(path).name[:7] for path in warehouse.superseded_paths()] == [
        "write=0",
        "_draft-",
    ]


def test_compaction_preserves_rows_and_reports_superseded_paths(
    warehouse, frame, monkeypatch
):
    monkeypatch.setattr(versioned, "UPSERTS_PER_COMPACTION", 2)
    for value, key in enumerate("abaca"):
        warehouse.upsert(KEYED_TABLE, frame((key, value)))
    current_df = warehouse.read(KEYED_TABLE)
    assert rows(current_df) == [("a", 4), ("b", 1), ("c", 3)]
    superseded = {Path(folder).name for folder in warehouse.superseded_paths()}
    assert len(superseded) == 3
    assert superseded.isdisjoint(
        Path(file).parent.name for file in current_df.inputFiles()
    )


def test_schema_mismatch_and_missing_table_raise_errors(warehouse, frame):
    warehouse.replace(OVERWRITE_TABLE, frame(("a", 1)))
    with pytest.raises(ValueError, match="is stored as"):
        warehouse.replace(OVERWRITE_TABLE, frame(("a", 1)).drop("value"))
    with pytest.raises(LookupError, match="No job has created"):
        warehouse.read(KEYED_TABLE)


def test_published_tables_reflect_new_writes(spark, tables, warehouse, frame):
    for value in (1, 2):
        tables.add("card_payments", payment(amount=float(value)))
        append_to_table(
            tables.payment_stream().select("amount"), warehouse, STREAMING_TABLE
        )
        warehouse.replace(OVERWRITE_TABLE, frame(("a", value)))
        Warehouse(spark, warehouse.root).publish("published")
        assert rows(spark.table("published.gold_whole")) == [("a", value)]
        assert spark.table("published.bronze_streamed").count() == value
    assert spark.readStream.table("published.bronze_streamed").isStreaming
    assert (
        spark.catalog.getTable("published.gold_whole").description
        == OVERWRITE_TABLE.comment
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark, frame):
    [file] = materialize(frame(("a", 1))).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session)
