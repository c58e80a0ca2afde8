"""Card-fraud detection and transaction monitoring on Apache Spark."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from threading import Event

from pyspark.sql import DataFrame

from txwatch import cycle, dashboard, erasure, stored
from txwatch.operators.alerts import MatchConfig
from txwatch.operators.quality import Expectation
from txwatch.plans.catalog import JOBS
from txwatch.plans.inputs import Inputs
from txwatch.session import build_session
from txwatch.sources.kafka import KafkaConnection, live_topic
from txwatch.storage.warehouse import Warehouse
from txwatch.streaming import merges, progress
from txwatch.streaming.pipeline import Pipeline
from txwatch.streaming.runner import LiveWarehouse
from txwatch.streaming.transports import Smtp

_DATA_HELP = "folder of Parquet tables, such as cardholders.parquet"
_ROOT_HELP = "where tables and progress are stored"
_DATABASE_HELP = "database of Spark's catalog in which to publish the tables"


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("txwatch").setLevel(logging.INFO)
    options.command(options)


def _update(options: Namespace) -> None:
    """Process new records from both feeds through every layer, once or until interrupted."""
    spark = build_session()
    if not options.every:
        _start_jobs(Warehouse(spark, options.root), options)
        return
    with LiveWarehouse(
        spark, options.root, timedelta(seconds=options.every)
    ) as live_warehouse:
        _start_jobs(live_warehouse, options)
        live_warehouse.run_until(Event())


def _start_jobs(warehouse: Warehouse, options: Namespace) -> None:
    inputs = Inputs(warehouse.spark, options.data)
    inputs.lend_to(warehouse)
    if options.kafka:
        topic = live_topic(
            inputs.spark, KafkaConnection.from_json(options.kafka.read_text())
        )
    else:
        topic = inputs.topic()
    pipeline = Pipeline(
        warehouse,
        transport=(
            Smtp(**json.loads(options.smtp.read_text())) if options.smtp else None
        ),
        matching=(
            MatchConfig(lateness=None) if options.keep_late_matches else MatchConfig()
        ),
        quarantines=options.quarantine,
        recovers=options.recover,
        drops_copies=options.drop_copies,
        attempts=options.attempts,
        retry_after=timedelta(seconds=options.retry_after),
    )
    if options.customer_changes:
        merges.merge_cardholders(
            warehouse, inputs.cardholders(), inputs.stream("cardholder_updates")
        )
    pipeline.update(
        topic, options.watchlist, lambda: _load_cardholders(warehouse, options)
    )
    if options.erase:
        erasure.erase(
            warehouse, inputs.spark.read.text(options.erase).toDF("customer_id")
        )
    _publish(warehouse, options)


def _rebuild(options: Namespace) -> None:
    """Rebuild the silver and gold layers from bronze with new data quality rules."""
    warehouse = Warehouse(build_session(), options.root)
    rules = [Expectation(**rule) for rule in json.loads(options.rules.read_text())]
    pipeline = Pipeline(warehouse, **stored.pin_payment_feed_config(warehouse))
    pipeline.rebuild(rules, _load_cardholders(warehouse, options))
    _publish(warehouse, options)


def _refresh_dashboard(options: Namespace) -> None:
    """Refresh the dashboard tables from the pipeline tables."""
    warehouse = Warehouse(build_session(), options.root)
    as_of = options.as_of or datetime.now(UTC)
    snapshot = dashboard.Snapshot.of_pipeline(
        warehouse, _load_cardholders(warehouse, options), as_of
    )
    dashboard.refresh(warehouse, snapshot).show(truncate=False)
    _publish(warehouse, options)


def _run_end_of_day(options: Namespace) -> None:
    """Backfill minute counts with late payments, then refresh the dashboard and fraud rings."""
    warehouse = Warehouse(build_session(), options.root)
    as_of = options.as_of or datetime.now(UTC)
    summary_df = cycle.run_end_of_day(
        Pipeline(warehouse), _load_cardholders(warehouse, options), as_of
    )
    summary_df.show(truncate=False)
    _publish(warehouse, options)


def _load_cardholders(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return (
        stored.cardholders(warehouse)
        or Inputs(warehouse.spark, options.data).cardholders()
    )


def _publish(warehouse: Warehouse, options: Namespace) -> None:
    if options.database:
        warehouse.publish(options.database)


def _run_job(options: Namespace) -> None:
    """Run one job against a folder of archived tables or a pipeline's warehouse root."""
    job = JOBS[options.job]
    job_kwargs = {
        name: value for name in ("root", "as_of") if (value := getattr(options, name))
    }
    for name in job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{options.job} takes no --{name.replace('_', '-')}")
    result_df = job(build_session(), options.data, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows)


def _list_jobs(options: Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _list_tables(options: Namespace) -> None:
    """List the stored tables, or their superseded files and folders."""
    warehouse = Warehouse(build_session(), options.root)
    tables = [f"{table.sql_name:40}{table.comment}" for table in warehouse.tables()]
    for line in warehouse.superseded_paths() if options.superseded else tables:
        print(line)


def _run_sql(options: Namespace) -> None:
    """Run SQL against the table views (e.g. gold_fraud_alerts), `progress` and `counters`."""
    warehouse = Warehouse(build_session(), options.root)
    warehouse.create_views()
    progress.read_batch_progress(warehouse).createOrReplaceTempView("progress")
    progress.counters(warehouse).createOrReplaceTempView("counters")
    warehouse.spark.sql(options.query).show(options.rows, truncate=False)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="txwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    def add_pipeline_command(
        name: str, handler: Callable[[Namespace], None]
    ) -> ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("--root", required=True, help=_ROOT_HELP)
        subparser.add_argument("--data", required=True, help=_DATA_HELP)
        subparser.add_argument("--database", help=_DATABASE_HELP)
        return subparser

    update_parser = add_pipeline_command("update", _update)
    update_parser.add_argument(
        "--watchlist", required=True, help="folder in which watchlist files land"
    )
    update_parser.add_argument(
        "--kafka", type=Path, help="JSON file of connection settings"
    )
    update_parser.add_argument(
        "--smtp", type=Path, help="JSON file of mail server settings"
    )
    update_parser.add_argument(
        "--attempts", type=int, default=1, help="how often to try each email"
    )
    update_parser.add_argument(
        "--retry-after",
        type=float,
        default=300,
        help="seconds until a refused email is due again",
    )
    update_parser.add_argument(
        "--quarantine", action="store_true", help="keep rejected messages"
    )
    update_parser.add_argument(
        "--recover", action="store_true", help="repair rejected messages"
    )
    update_parser.add_argument(
        "--drop-copies", action="store_true", help="ignore re-sent payments"
    )
    update_parser.add_argument(
        "--customer-changes",
        action="store_true",
        help="apply new cardholder_updates first",
    )
    update_parser.add_argument(
        "--keep-late-matches",
        action="store_true",
        help="match late and back-dated rows too",
    )
    mode_group = update_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep running at this pace"
    )
    mode_group.add_argument(
        "--erase", help="text file of customer ids to erase after the update"
    )

    rebuild_parser = add_pipeline_command("rebuild", _rebuild)
    rebuild_parser.add_argument(
        "--rules",
        type=Path,
        required=True,
        help="JSON list of rules: name, condition and action",
    )

    for name, report_handler in (
        ("dashboard", _refresh_dashboard),
        ("close-day", _run_end_of_day),
    ):
        report_parser = add_pipeline_command(name, report_handler)
        report_parser.add_argument(
            "--as-of", type=_parse_timestamp, help="reporting time; now by default"
        )

    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--data", required=True, help=f"{_DATA_HELP}, or a root of the pipeline"
    )
    run_parser.add_argument(
        "--root", help=f"{_ROOT_HELP}; a temporary folder by default"
    )
    run_parser.add_argument(
        "--as-of", type=_parse_timestamp, help="reporting time, for jobs that have one"
    )
    run_parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )

    add_command("jobs", _list_jobs)

    tables_parser = add_command("tables", _list_tables)
    tables_parser.add_argument("--root", required=True, help=_ROOT_HELP)
    tables_parser.add_argument(
        "--superseded", action="store_true", help="list paths that may expire"
    )

    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("query")
    sql_parser.add_argument("--root", required=True, help=_ROOT_HELP)
    sql_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    return parser
