"""Progress metrics per job and micro-batch: input rows, watermark, state changes and counters."""

import json
import logging
from collections.abc import Mapping
from dataclasses import replace
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode
from pyspark.sql.streaming import StreamingQuery

from txwatch.storage.warehouse import Table, Warehouse

_LOG = logging.getLogger(__name__)

_SCHEMA = """table string, batch_id bigint, started_at timestamp_ltz, input_rows bigint,
    watermark timestamp_ltz, state_rows_written bigint, state_rows_removed bigint,
    late_state_rows bigint, counters map<string, bigint>"""


def record_progress(
    warehouse: Warehouse,
    table: Table,
    query: StreamingQuery,
    batch_counters: dict[int, Mapping],
) -> None:
    """Log and store metrics for completed micro-batches, removing them from `batch_counters`."""
    folder = warehouse.folder(table, "progress")
    for progress in query.recentProgress:
        path = f"{folder}/{progress.batchId:012d}.json"
        if "addBatch" in progress.durationMs and not warehouse.files.exists(path):
            summary = {
                "table": table.name,
                **_summarize_progress(json.loads(progress.json)),
            }
            summary["counters"] |= batch_counters.pop(progress.batchId, {})
            _LOG.info("%s", summary)
            warehouse.files.create_json(path, summary)


def read_batch_progress(warehouse: Warehouse) -> DataFrame:
    """Return one row per micro-batch of every job that has run in this warehouse.

    `late_state_rows` counts the rows that stateful operators dropped as late, measured after
    partial aggregation or salting.
    """
    reader = warehouse.spark.read.schema(_SCHEMA)
    folders = []
    for table in warehouse.tables():
        # A job reset by a rebuild writes its progress alongside the rebuilt tables.
        job_tables = replace(table, is_derived=True), table
        candidate_folders = (
            warehouse.folder(job_table, "progress") for job_table in job_tables
        )
        folders += islice(filter(warehouse.files.exists, candidate_folders), 1)
    return reader.json(folders, pathGlobFilter="*.json")


def counters(warehouse: Warehouse) -> DataFrame:
    """Sum each table's named counters, such as quality rule results, over all runs."""
    values = read_batch_progress(warehouse).select(
        "table", explode("counters").alias("counter", "value")
    )
    return values.groupBy("table", "counter").agg(F.sum("value").alias("value"))


def _summarize_progress(progress: dict[str, Any]) -> dict[str, Any]:
    state_operators = progress["stateOperators"]
    observed_metrics = progress.get("observedMetrics", {}).values()
    return {
        "batch_id": progress["batchId"],
        "started_at": progress["timestamp"],
        "input_rows": progress["numInputRows"],
        "watermark": progress.get("eventTime", {}).get("watermark"),
        "state_rows_written": sum(op["numRowsUpdated"] for op in state_operators),
        "state_rows_removed": sum(op["numRowsRemoved"] for op in state_operators),
        "late_state_rows": sum(
            op["numRowsDroppedByWatermark"] for op in state_operators
        ),
        "counters": {
            name: value for group in observed_metrics for name, value in group.items()
        },
    }
