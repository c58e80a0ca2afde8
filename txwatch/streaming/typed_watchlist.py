"""Ingest watchlist files into a typed table whose schema evolves as new fields appear.

A field's type is inferred from its first batch and never changes. Mismatched values and malformed
lines go to `_rescued_data`, so bad input neither loses data nor fails the job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, desc, lit, lower, transform

from txwatch import tables
from txwatch.operators import watchlist
from txwatch.operators.ordered import first_row_per_group
from txwatch.sources.watchlist_files import bulk_file_listing, stream_lines
from txwatch.storage.scratch import cached
from txwatch.storage.warehouse import Warehouse
from txwatch.streaming.runner import for_each_batch

_COLUMN_REGISTRY_SCHEMA = "batch_id bigint, field_name string, column_type string"
_COUNTS_SCHEMA = """run_number int, field_name string, column_type string, typed_count bigint,
    rescued_count bigint"""


def ingest_typed_watchlist(
    warehouse: Warehouse,
    source_dir: str,
    run_number: int | None = None,
    text_fields: Sequence[str] = (),
    max_columns: int = 5000,
) -> DataFrame:
    """Ingest new non-blank lines and record the typed and rescued value counts for each field.

    Args:
        run_number: identifies this run in the counts table. Defaults to the 1-based batch number.
        text_fields: fields declared as string columns up front, regardless of their values.
        max_columns: limits the schema width, since the schema is included in every query plan and
            file footer. The least frequent fields beyond this limit go to `_rescued_data`.
    """
    column_registry = warehouse.versioned(tables.TYPED_COLUMNS, _COLUMN_REGISTRY_SCHEMA)
    counts_table = warehouse.versioned(tables.TYPED_COUNTS, _COUNTS_SCHEMA)

    def get_column_types(before: int | None = None) -> dict[str, str]:
        registry_rows = sorted(column_registry.read(before).collect())
        return dict.fromkeys(text_fields, "string") | {
            name: dtype for _, name, dtype in registry_rows
        }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as lines:
            new_columns = _new_columns(
                lines, list(get_column_types(before=batch_id)), max_columns
            )
            column_registry.append(
                new_columns.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
            )
            column_types = get_column_types()
            entries = watchlist.typed_entries(lines, column_types)
            warehouse.versioned(tables.TYPED_WATCHLIST, entries.schema).append(
                entries, batch_id
            )
            run_column = lit(run_number or batch_id + 1).alias("run_number")
            counts_table.append(
                watchlist.typing_counts(lines, column_types).select("*", run_column),
                batch_id,
            )

    with bulk_file_listing(warehouse.spark):
        lines = stream_lines(warehouse.spark, source_dir)
        schema = watchlist.typed_entries(lines, get_column_types()).schema
        warehouse.versioned(tables.TYPED_WATCHLIST, schema)
        for_each_batch(lines, warehouse, tables.TYPED_WATCHLIST, process_batch)
    return warehouse.read(tables.TYPED_WATCHLIST)


def _new_columns(
    lines: DataFrame, existing_columns: list[str], max_columns: int
) -> DataFrame:
    """Return the names and inferred types of the most frequent new fields within the column limit.

    Spark column names are case-insensitive, so among names that differ only by case, only the
    lexicographically greatest is kept.
    """
    existing_lowercase = transform(
        lit(existing_columns).cast("array<string>"), lambda name: lower(name)
    )
    fields = watchlist.profile_fields(lines).withColumn("lowered", lower("field_name"))
    new_fields = fields.filter(~array_contains(existing_lowercase, col("lowered")))
    return (
        first_row_per_group(new_fields, ["lowered"], desc("field_name"))
        .orderBy(desc("line_count"), "field_name")
        .limit(max(max_columns - len(existing_columns), 0))
        .selectExpr("field_name", "inferred_type AS column_type")
    )
