"""Builders for small test archives. All names, card numbers and addresses are synthetic."""

import json
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txwatch.operators.skew import MIN_HOT_ROWS
from txwatch.plans.inputs import Inputs
from txwatch.schemas import ARCHIVE_SCHEMAS, PAYMENT_SCHEMA

START = datetime(2025, 3, 5, 10)

# Disable automatic broadcast joins and lower the hot-key threshold so that small inputs exercise
# the same code paths as large ones.
LARGE_DATA_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_HOT_ROWS: "5"}

_id_counter = count(1)


class TableArchive(Inputs):
    """An archive that tests can append rows to, writing one Parquet file per call."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        for table_name in ARCHIVE_SCHEMAS:
            Path(folder, f"{table_name}.parquet").mkdir(parents=True)
            self.add(table_name)

    def add(self, table_name: str, *rows: dict) -> None:
        table = pa.Table.from_pylist(
            list(rows), to_arrow_schema(ARCHIVE_SCHEMAS[table_name])
        )
        pq.write_table(
            table,
            f"{self.folder}/{table_name}.parquet/part-{next(_id_counter):06}.parquet",
        )


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame via Arrow, so that reading it requires no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the UTC timestamp at the given offset from `START`."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def payment(time: datetime | None = START, **fields) -> dict:
    record_id = next(_id_counter)
    arrival_time = fields.get("kafka_timestamp", time or START).replace(tzinfo=UTC)
    return {
        "transaction_id": f"T{record_id}",
        "customer_id": "C1",
        "card_number": "CARD0001",
        "merchant_id": "M1",
        "merchant_name": "Corner Shop",
        "merchant_category": "RETAIL",
        "amount": 10.0,
        "currency": "EUR",
        "transaction_type": "PURCHASE",
        "payment_channel": "POS",
        "device_id": "D1",
        "city": "Northtown",
        "country": "DE",
        "transaction_timestamp": time and time.isoformat(),
        "is_international": False,
        "status": "APPROVED",
        "kafka_topic": "payments",
        "kafka_partition": 0,
        "kafka_offset": record_id,
        "kafka_timestamp": arrival_time,
        "bronze_ingestion_timestamp": arrival_time,
        "silver_ingestion_timestamp": arrival_time,
    } | fields


def to_json(value: dict | list) -> str:
    """Serialize to JSON, quoting NaN and infinities so that the output is valid."""
    return re.sub(r"(?<=: )(NaN|-?Infinity)", r'"\1"', json.dumps(value))


def message(value: dict | str | bytes | None, **fields) -> dict:
    """Build a Kafka record containing a payment payload, or arbitrary text or bytes."""
    if isinstance(value, dict):
        value = to_json(
            {name: value[name] for name in PAYMENT_SCHEMA.names if name in value}
        )
    return {
        "kafka_topic": "payments",
        "kafka_partition": 0,
        "kafka_offset": next(_id_counter),
        "kafka_timestamp": START,
        "timestamp_type": 0,
        "message_value": value.encode() if isinstance(value, str) else value,
    } | fields


def entry(
    watchlist_id: str | None = "CARD0001", time: datetime | None = START, **fields
) -> dict:
    return {
        "watchlist_id": watchlist_id,
        "watch_type": "card",
        "status": "active",
        "risk_level": "high",
        "action": "block",
        "effective_from": time and time.strftime("%d-%b-%Y %H:%M:%S"),
        "source_file": "/landing/list.json",
        "ingestion_timestamp": time or START,
    } | fields


def line(text: str, file_name: str = "list.json", landed_at: datetime = START) -> dict:
    return {
        "file_name": file_name,
        "line_number": next(_id_counter),
        "landed_at": landed_at,
        "line_text": text,
    }


def cardholder(
    customer_id: str | None = "C1", limit: float | None = 100.0, **fields
) -> dict:
    return {
        "customer_id": customer_id,
        "first_name": "Robin",
        "last_name": "Example",
        "email": f"{customer_id}@mail.test",
        "transaction_limit": limit,
        "risk_score": 10,
        "customer_segment": "STANDARD",
    } | fields


def update(time: datetime, change_type: str = "UPSERT", **fields) -> dict:
    cdc_metadata = {
        "update_id": next(_id_counter),
        "change_type": change_type,
        "changed_at": time,
    }
    return cdc_metadata | cardholder(**fields)
