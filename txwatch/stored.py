"""Readers that expose the pipeline's stored tables and configuration to downstream jobs."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from txwatch import tables
from txwatch.operators.changes import existing_cardholders
from txwatch.operators.payments import PAYMENT_RULES
from txwatch.operators.quality import Expectation
from txwatch.schemas import CARDHOLDER_SCHEMA
from txwatch.storage.warehouse import Table, Warehouse


def pin_payment_feed_config(
    warehouse: Warehouse, recovers: bool = False, drops_copies: bool = False
) -> dict:
    """Return the payment feed's recovery and deduplication flags, pinned by the first call."""
    config = {"recovers": recovers, "drops_copies": drops_copies}
    return warehouse.pinned("payment_feed", lambda: config)


def rules(warehouse: Warehouse) -> tuple[Expectation, ...]:
    """Return the data quality rules of the latest rebuild, or the defaults if there is none."""
    if rebuild := warehouse.last_rebuild():
        return tuple(Expectation(**rule) for rule in rebuild["settings"]["rules"])
    return PAYMENT_RULES


def raw_message_stream(
    warehouse: Warehouse, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream bronze messages. After a rebuild, start with the messages retained by an erasure."""
    appended_df = warehouse.stream(tables.RAW_MESSAGES, bytes_per_batch)
    rebuild = warehouse.last_rebuild()
    if retained_dir := rebuild and rebuild["settings"]["kept_messages"]:
        # Use a glob pattern so the directory can safely be expired once it has been read.
        reader = warehouse.spark.readStream.schema(appended_df.schema)
        return appended_df.union(
            reader.parquet(f"{retained_dir}*", recursiveFileLookup=True)
        )
    return appended_df


def payments(warehouse: Warehouse) -> DataFrame:
    """Read the payments used for alerting and counts."""
    return _union_by_name(map(warehouse.read, _payment_tables(warehouse)))


def payment_stream(
    warehouse: Warehouse, bytes_per_batch: int | None = None, with_copies: bool = False
) -> DataFrame:
    """Read `payments` as a stream. Set `with_copies` to read them before deduplication."""
    sources = _payment_tables(warehouse, with_copies)
    return _union_by_name(warehouse.stream(table, bytes_per_batch) for table in sources)


def cardholders(warehouse: Warehouse) -> DataFrame | None:
    """Read the cardholders with CDC changes applied, or return None if they are not loaded yet."""
    if tables.CARDHOLDERS not in warehouse:
        return None
    versions = warehouse.read(tables.CARDHOLDERS)
    if not versions.inputFiles():
        return None
    return existing_cardholders(versions).select(*CARDHOLDER_SCHEMA.names)


def _payment_tables(warehouse: Warehouse, with_copies: bool = False) -> list[Table]:
    config = pin_payment_feed_config(warehouse)
    if config["drops_copies"] and not with_copies:
        return [tables.DISTINCT_PAYMENTS]
    return (
        [tables.PAYMENTS, tables.RECOVERED_PAYMENTS]
        if config["recovers"]
        else [tables.PAYMENTS]
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
