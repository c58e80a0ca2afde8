"""End-to-end pipeline plans over the recorded feeds: full, incremental, continuous, maintenance."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from txwatch import cycle, erasure, stored, tables
from txwatch.operators import audits, changes
from txwatch.operators.alerts import MatchConfig
from txwatch.operators.payments import PAYMENT_RULES
from txwatch.plans.inputs import Inputs
from txwatch.plans.monitoring import WIDGET_SQL
from txwatch.plans.networks import FRAUD_RINGS_SQL
from txwatch.plans.shared_sql import FEED_CTES, STORED_CTES
from txwatch.plans.upkeep import UPSERT_CARDHOLDERS_SQL, upsert_cardholders
from txwatch.sources.kafka import to_kafka_records
from txwatch.sources.replay import Feed, Replay
from txwatch.sources.watchlist_files import restore_files, with_file_arrival
from txwatch.storage.scratch import materialize
from txwatch.storage.warehouse import Warehouse
from txwatch.streaming import merges
from txwatch.streaming.layers import Rules
from txwatch.streaming.outbox import FRAUD_MAIL, HIGH_VALUE_MAIL
from txwatch.streaming.pipeline import Pipeline
from txwatch.streaming.runner import LiveWarehouse
from txwatch.streaming.transports import DryRun, Transport

# Replays split the four days of recorded feeds after day two and report at the end of day four.
MIDWAY = (datetime(2025, 3, 19, tzinfo=UTC),)
END_OF_FEEDS = datetime(2025, 3, 21, tzinfo=UTC)

STRICT_RULES = tuple(replace(rule, action="drop") for rule in PAYMENT_RULES)

_NOTHING_IS_LATE = MatchConfig(lateness=None)

# Target table of each pipeline job.
DATASETS = {
    "ingest_transaction_messages": tables.RAW_MESSAGES,
    "ingest_watchlist_files": tables.RAW_WATCHLIST,
    "clean_transactions": tables.PAYMENTS,
    "clean_watchlist": tables.WATCHLIST,
    "fraud_alerts": tables.FRAUD_ALERTS,
    "high_value_alerts": tables.HIGH_VALUE_ALERTS,
    "tumbling_count": tables.MINUTE_COUNTS,
    "sliding_count": tables.SLIDING_COUNTS,
    "fraud_notification_sink": FRAUD_MAIL.deliveries,
    "high_value_notification_sink": HIGH_VALUE_MAIL.deliveries,
}
_DATASETS_OF_CUSTOMERS = {
    "cardholders": tables.CARDHOLDERS,
    "ingest_transaction_messages": tables.RAW_MESSAGES,
    "quarantine_transactions": tables.QUARANTINE,
    "clean_transactions": tables.PAYMENTS,
    "fraud_alerts": tables.FRAUD_ALERTS,
    "high_value_alerts": tables.HIGH_VALUE_ALERTS,
    "fraud_notification_sink": FRAUD_MAIL.deliveries,
    "high_value_notification_sink": HIGH_VALUE_MAIL.deliveries,
}

# SQL fragments that substitute the feeds for the archived tables and render dataset rows as text.
_FROM_FEEDS = f"""{FEED_CTES}, card_payments AS (
    SELECT * REPLACE (timezone('UTC', kafka_timestamp) AS kafka_timestamp) FROM accepted
), watchlist_entries AS (
    SELECT *, landed_at AS ingestion_timestamp FROM lines WHERE NOT is_blank
)"""
_DATASET_NAMES = f"""(SELECT unnest({list(DATASETS)}) AS dataset,
    unnest({[table.layer for table in DATASETS.values()]}) AS layer)"""
_DATASET_ROWS = f"""{_FROM_FEEDS} FROM ({STORED_CTES}
    SELECT 'ingest_transaction_messages' AS dataset, '' AS content,
        [coalesce(customer_id, try(decode(message_key)))] AS owners
    FROM messages JOIN card_messages USING (kafka_partition, kafka_offset)
    UNION ALL SELECT 'ingest_watchlist_files', '', [] FROM watchlist_entries
    UNION ALL SELECT 'clean_transactions', payments::TEXT, [customer_id] FROM payments
    UNION ALL SELECT 'clean_watchlist', '', [] FROM watchlist
    UNION ALL SELECT 'fraud_alerts', alert_id, [customer_id] FROM fraud
    UNION ALL SELECT 'high_value_alerts', alert_id, [customer_id] FROM high_value
    UNION ALL SELECT 'tumbling_count', minutes::TEXT, [] FROM minutes
    UNION ALL SELECT 'sliding_count', (window_start, count(*))::TEXT, []
    FROM slides GROUP BY window_start
    UNION ALL SELECT 'fraud_notification_sink', alert_id, list(customer_id) FROM fraud GROUP BY 2
    UNION ALL SELECT 'high_value_notification_sink', alert_id, list(customer_id)
    FROM high_value GROUP BY 2
)"""


def full_update(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Run the full pipeline once over the recorded feeds and return each table's row count.

    Use this job for scheduled runs. The counts are read back from storage, so they reflect what
    consumers of each layer see.
    """
    data = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    _update_pipeline(Pipeline(warehouse, transport or _dry_run_transport(data)), data)
    tables_by_label = {
        (dataset, table.layer): table for dataset, table in DATASETS.items()
    }
    return warehouse.row_counts(tables_by_label, "dataset", "layer")


FULL_UPDATE_SQL = f"""
SELECT dataset, layer, count(content) AS row_count
FROM {_DATASET_NAMES} LEFT JOIN ({_DATASET_ROWS}) USING (dataset) GROUP BY ALL"""


def incremental_update(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cuts: Sequence[datetime] = MIDWAY,
) -> DataFrame:
    """Replay the feeds as scheduled runs and return the alerts appended by each run.

    There is one run per cutoff in `cuts`, one for the remaining data, and a final run with no new
    input. Each later call on the same root adds one run for rows added to the feeds since then.
    No rows are treated as late. The replay writes to `<root>/replay/updates` to isolate its layers
    from those of real updates.
    """
    data = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root and f"{root}/replay/updates")
    pipeline = Pipeline(warehouse, matching=_NOTHING_IS_LATE, counts_traffic=False)
    feeds = _ReplayedFeeds(data, warehouse, cuts)
    idle_run = len(cuts) + 2

    def run_update(run_number: int) -> None:
        pipeline.update(feeds.topic, feeds.watchlist_folder, data.cardholders())
        _record_new_alerts(warehouse, run_number)

    for batch_number in feeds.land():
        run_update(batch_number + (batch_number >= idle_run))
        if batch_number + 1 == idle_run:
            run_update(idle_run)
    grouped = warehouse.read(tables.REPLAYED_ALERTS).groupBy(
        "run_number", "alert_id", "alert_type"
    )
    return grouped.agg(F.sum("alert_count").alias("alert_count"))


INCREMENTAL_UPDATE_SQL = f"""{FEED_CTES}, files AS (
    SELECT file_name, timezone('UTC', min(landed_at)) AS file_landed_at FROM lines GROUP BY ALL
), alerts AS (
    SELECT 'ALERT-' || transaction_id AS alert_id, 'HIGH_VALUE_TRANSACTION' AS alert_type,
        kafka_timestamp AS complete_at
    FROM accepted JOIN cardholders USING (customer_id) WHERE amount > transaction_limit
    UNION ALL
    SELECT 'FRAUD-' || transaction_id || '-' || card_number, 'FRAUD_WATCHLIST_MATCH',
        greatest(kafka_timestamp, file_landed_at)
    FROM accepted JOIN cardholders USING (customer_id)
    JOIN lines ON card_number = upper(watchlist_id) JOIN files USING (file_name)
)
SELECT if(complete_at < '2025-03-19', 1, 2) AS run_number, alert_id, alert_type,
    count(*) AS alert_count
FROM alerts GROUP BY ALL"""


def continuous_alerts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: timedelta = timedelta(milliseconds=500),
    cuts: Sequence[datetime] = MIDWAY,
    transport: Transport | None = None,
) -> DataFrame:
    """Run all layers continuously as the feeds arrive in batches, and return alerts per batch.

    Customer changes are upserted after the first batch and picked up by the running queries.
    """
    data = Inputs(spark, data_dir)
    with LiveWarehouse(spark, root and f"{root}/replay/waves", interval) as live:
        feeds = _ReplayedFeeds(data, live, cuts)
        pipeline = Pipeline(
            live, transport or _dry_run_transport(data), matching=_NOTHING_IS_LATE
        )
        pipeline.update(
            feeds.topic, feeds.watchlist_folder, lambda: _load_cardholders(live, data)
        )
        for batch_number in feeds.land():
            live.drain()
            _record_new_alerts(live, batch_number)
            upsert_cardholders(spark, data_dir, live.root)
    return live.read(tables.REPLAYED_ALERTS).withColumnRenamed("run_number", "wave")


CONTINUOUS_ALERTS_SQL = f"""{FEED_CTES}, files AS (
    SELECT file_name, timezone('UTC', min(landed_at)) AS file_landed_at FROM lines GROUP BY ALL
), customers AS (
    SELECT 1 AS wave, * FROM cardholders
    UNION ALL BY NAME SELECT 2 AS wave, * FROM ({UPSERT_CARDHOLDERS_SQL})
), alerts AS (
    SELECT wave, 'ALERT-' || transaction_id AS alert_id, email AS customer_email,
        'HIGH_VALUE_TRANSACTION' AS alert_type, kafka_timestamp AS complete_at
    FROM accepted JOIN customers USING (customer_id) WHERE amount > transaction_limit
    UNION ALL
    SELECT wave, 'FRAUD-' || transaction_id || '-' || card_number, email, 'FRAUD_WATCHLIST_MATCH',
        greatest(kafka_timestamp, file_landed_at)
    FROM accepted JOIN customers USING (customer_id)
    JOIN lines ON card_number = upper(watchlist_id) JOIN files USING (file_name)
)
SELECT * EXCLUDE (complete_at), count(*) AS alert_count
FROM alerts WHERE wave = if(complete_at < '2025-03-19', 1, 2) GROUP BY ALL"""


def monitoring_cycle(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = END_OF_FEEDS,
    cuts: Sequence[datetime] = MIDWAY,
    transport: Transport | None = None,
) -> DataFrame:
    """Run a daily cycle on one root: upsert customers, update the pipeline, then build reports.

    Returns the row count and the sum of the main metric for each widget and for the fraud rings.
    """
    data = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    data.lend_to(warehouse)
    cardholders = materialize(upsert_cardholders(spark, data_dir, warehouse.root))
    pipeline = Pipeline(
        warehouse, transport or _dry_run_transport(data), matching=_NOTHING_IS_LATE
    )
    feeds = _ReplayedFeeds(data, warehouse, cuts)
    for _ in feeds.land():
        pipeline.update(feeds.topic, feeds.watchlist_folder, cardholders)
    return cycle.run_end_of_day(pipeline, cardholders, as_of)


_DAY_REPORTS = (
    "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS dataset, count(*) AS row_count,
            coalesce(sum(COLUMNS('^({"|".join(cycle.SUMMARY_METRICS)})$')), 0)::BIGINT AS total
        FROM ({sql})"""
        for name, sql in (WIDGET_SQL | {"fraud_rings": FRAUD_RINGS_SQL}).items()
    )
    .replace("2025-03-17", "2025-03-21")
    .replace("2025-03-16", "2025-03-20")
    .replace("2025-03-10", "2025-03-14")
)
MONITORING_CYCLE_SQL = f"""{_FROM_FEEDS}, merged AS ({UPSERT_CARDHOLDERS_SQL}),
cardholders AS (FROM merged) {_DAY_REPORTS}"""


def reprocess_history(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rules: Rules = STRICT_RULES,
    transport: Transport | None = None,
) -> DataFrame:
    """Run an update, rebuild silver and gold with new data quality rules, and count changed rows.

    By default, the amount rule drops failing rows instead of warning. Emails are not resent.
    """
    data = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    pipeline = Pipeline(warehouse, transport or _dry_run_transport(data))
    _update_pipeline(pipeline, data)

    def read_tables() -> list[DataFrame]:
        """Read each dataset. Non-derived tables are not rebuilt, so only row counts are needed."""
        return [
            warehouse.read(t).select("*" if t.is_derived else [])
            for t in DATASETS.values()
        ]

    before = read_tables()
    pipeline.rebuild(rules, _load_cardholders(warehouse, data))
    differences = (
        audits.summarize_diff(*versions).select(lit(dataset).alias("dataset"), "*")
        for dataset, *versions in zip(DATASETS, before, read_tables(), strict=True)
    )
    return reduce(DataFrame.union, differences)


REPROCESS_HISTORY_SQL = f"""
WITH before AS ({_DATASET_ROWS}), rebuilt AS (
    {_DATASET_ROWS.replace("FROM accepted", "FROM accepted WHERE amount > 0")}
), copies AS (
    SELECT dataset, content, sum(old) AS old, sum(new) AS new FROM (
        SELECT *, 1 AS old, (dataset LIKE '%sink')::INT AS new FROM before
        UNION ALL SELECT *, 0, 1 FROM rebuilt WHERE dataset NOT LIKE '%sink'
        UNION ALL SELECT dataset, NULL, NULL, 0, 0 FROM {_DATASET_NAMES}
    ) GROUP BY ALL
)
SELECT dataset, sum(old)::BIGINT AS rows_before, sum(new)::BIGINT AS rows_after,
    sum(greatest(old - new, 0))::BIGINT AS removed_rows,
    sum(greatest(new - old, 0))::BIGINT AS added_rows
FROM copies GROUP BY ALL"""


def erase_customers(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    customers: DataFrame | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Run an update, erase `customers` from every layer, and count erased and remaining rows.

    Defaults to customers whose latest change is a delete. Afterwards, `tables --superseded` lists
    the files that held their data so the retention job can remove them.
    """
    data = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    if customers is None:
        versions = changes.cardholder_versions(data.read("cardholder_updates"))
        customers = changes.latest_cardholders(versions).filter("is_deleted")
    merges.load_cardholders(warehouse, data.cardholders())
    _update_pipeline(
        Pipeline(warehouse, transport or _dry_run_transport(data), quarantines=True),
        data,
    )
    tables_by_label = {
        (dataset,): table for dataset, table in _DATASETS_OF_CUSTOMERS.items()
    }
    before = materialize(
        warehouse.row_counts(tables_by_label, "dataset").toDF("dataset", "rows_before")
    )
    erasure.erase(warehouse, customers)
    return before.join(
        warehouse.row_counts(tables_by_label, "dataset"), "dataset"
    ).selectExpr(
        "dataset",
        "rows_before - row_count AS erased_rows",
        "row_count AS remaining_rows",
    )


ERASE_CUSTOMERS_SQL = f"""{FEED_CTES}, deleted AS (
    SELECT customer_id FROM cardholder_updates
    EXCEPT SELECT customer_id FROM ({UPSERT_CARDHOLDERS_SQL})
), judged AS (
    SELECT dataset, list_has_any(owners, (SELECT list(customer_id) FROM deleted)) IS TRUE AS goes
    FROM (
        SELECT dataset, owners FROM ({_DATASET_ROWS})
        UNION ALL SELECT 'cardholders', [customer_id] FROM cardholders
        UNION ALL
        SELECT 'quarantine_transactions', [coalesce(customer_id, try(decode(message_key)))]
        FROM messages JOIN card_messages USING (kafka_partition, kafka_offset)
        ANTI JOIN accepted USING (kafka_partition, kafka_offset)
    )
)
SELECT dataset, count(*) FILTER (goes) AS erased_rows, count(*) FILTER (NOT goes) AS remaining_rows
FROM (SELECT unnest({list(_DATASETS_OF_CUSTOMERS)}) AS dataset) LEFT JOIN judged USING (dataset)
GROUP BY ALL"""


class _ReplayedFeeds:
    """Replays both recorded feeds in batches, exposed as `topic` and `watchlist_folder`."""

    def __init__(
        self, data: Inputs, warehouse: Warehouse, cuts: Sequence[datetime]
    ) -> None:
        lines = data.read("watchlist_lines")
        self._replay = Replay(
            warehouse.path("landing"),
            cuts,
            topic=Feed(to_kafka_records(data.read("card_messages")), "timestamp"),
            lines=Feed(with_file_arrival(lines), "file_landed_at"),
        )
        self.topic = self._replay.stream("topic")
        self.watchlist_folder = warehouse.path("landing.watchlist")
        warehouse.files.make_folder(self.watchlist_folder)

    def land(self) -> Iterator[int]:
        """Write each batch to the landing directory, then yield its run number."""
        for run_number in self._replay.runs():
            restore_files(
                self._replay.instalment("lines", run_number), self.watchlist_folder
            )
            yield run_number


def _dry_run_transport(data: Inputs) -> Transport:
    return DryRun(data.read("mailbox_faults"))


def _load_cardholders(warehouse: Warehouse, data: Inputs) -> DataFrame:
    return stored.cardholders(warehouse) or data.cardholders()


def _update_pipeline(pipeline: Pipeline, data: Inputs) -> None:
    warehouse = pipeline.warehouse
    landing_dir = warehouse.path("landing.watchlist")
    data.lend_to(warehouse)
    restore_files(data.read("watchlist_lines"), landing_dir)
    pipeline.update(data.topic(), landing_dir, _load_cardholders(warehouse, data))


def _record_new_alerts(warehouse: Warehouse, run_number: int) -> None:
    """Record under `run_number` the alerts not already attributed to an earlier run."""
    key_cols = ["alert_id", "customer_email", "alert_type"]
    schema = f"run_number int, {', '.join(f'{name} string' for name in key_cols)}, alert_count bigint"
    alert_log = warehouse.versioned(tables.REPLAYED_ALERTS, schema)
    count_deltas = (
        alert_log.read().select(*key_cols, -col("alert_count")).toDF(*key_cols, "rows")
    )
    for table in (tables.FRAUD_ALERTS, tables.HIGH_VALUE_ALERTS):
        count_deltas = count_deltas.union(
            warehouse.read(table).select(*key_cols, lit(1))
        )
    counts = count_deltas.groupBy(*key_cols).agg(F.sum("rows").alias("alert_count"))
    alert_log.append(
        counts.filter("alert_count > 0").withColumn("run_number", lit(run_number))
    )
