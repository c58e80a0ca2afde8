"""End-to-end pipeline tests, run through the Python API and the CLI."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from tests.builders import at, cardholder, message, payment, update
from tests.comparison import rows
from txwatch import cli, dashboard
from txwatch import tables as stored
from txwatch.plans import monitoring, updates
from txwatch.plans.catalog import JOBS
from txwatch.streaming import layers, progress
from txwatch.streaming.pipeline import Pipeline


@pytest.fixture
def landing(tables, tmp_path) -> str:
    """Return a landing directory with one watchlisted card.

    Also seed the topic with a duplicated high-value payment on that card, a later payment on
    another card and a malformed message.
    """
    duplicate = payment(transaction_id="big", amount=500.0)
    later_payment = payment(at(30), card_number="OTHER")
    tables.add(
        "card_messages", *map(message, [duplicate, duplicate, later_payment, "junk"])
    )
    tables.add("cardholders", cardholder())
    landing_dir = Path(tmp_path, "landing")
    landing_dir.mkdir()
    Path(landing_dir, "list.json").write_text(json.dumps({"watchlist_id": "card0001"}))
    return str(landing_dir)


def test_update_is_idempotent(spark, small_data, warehouse):
    first_run = rows(updates.full_update(spark, small_data, warehouse.root))
    assert all(count > 0 for _, _, count in first_run)
    assert rows(updates.full_update(spark, small_data, warehouse.root)) == first_run


def test_job_failure_propagates_and_next_update_recovers(tables, warehouse, landing):
    bad_df = tables.cardholders().withColumn(
        "email", raise_error("no access").cast("string")
    )
    with pytest.raises(StreamingQueryException, match="no access"):
        Pipeline(warehouse).update(tables.topic(), landing, bad_df)
    assert rows(warehouse.read(stored.MINUTE_COUNTS), "transaction_count") == [(2,)]
    Pipeline(warehouse).update(tables.topic(), landing, tables.cardholders())
    assert rows(warehouse.read(stored.FRAUD_ALERTS), "transaction_id") == [("big",)] * 2
    assert (
        rows(warehouse.read(stored.HIGH_VALUE_ALERTS), "transaction_id")
        == [("big",)] * 2
    )


def test_recovered_payment_triggers_alerts(tables, warehouse, landing):
    payload = (
        b"[%s]"
        % message(payment(transaction_id="wrapped", amount=500.0))["message_value"]
    )
    tables.add("card_messages", message(payload))
    for _ in range(2):
        Pipeline(warehouse, recovers=True).update(
            tables.topic(), landing, tables.cardholders()
        )
    for table in (stored.FRAUD_ALERTS, stored.HIGH_VALUE_ALERTS):
        assert rows(warehouse.read(table), "transaction_id") == [
            ("big",),
            ("big",),
            ("wrapped",),
        ]
    assert rows(warehouse.read(stored.MINUTE_COUNTS), "transaction_count") == [(3,)]


def test_backlog_is_split_into_batches_without_dropping_rows_as_late(
    tables, warehouse, landing
):
    for minute in (0.5, 0.7):
        layers.ingest_messages(warehouse, tables.topic())
        tables.add("card_messages", message(payment(at(minute), amount=500.0)))
    Pipeline(warehouse, bytes_per_batch=1).update(
        tables.topic(), landing, tables.cardholders()
    )
    non_empty_batches_df = progress.read_batch_progress(warehouse).filter(
        "input_rows > 0"
    )
    batch_counts = dict(rows(non_empty_batches_df.groupBy("table").count()))
    assert (
        batch_counts[stored.PAYMENTS.name]
        == batch_counts[stored.HIGH_VALUE_ALERTS.name]
        == 3
    )
    assert warehouse.read(stored.HIGH_VALUE_ALERTS).count() == 4
    assert warehouse.read(stored.FRAUD_ALERTS).count() == 4
    assert rows(warehouse.read(stored.MINUTE_COUNTS), "transaction_count") == [(4,)]


def test_alerts_reflect_customer_changes_when_enabled(tables, warehouse, landing):
    tables.add("cardholder_updates", update(at(0), limit=5.0))
    path_args = [
        "--root",
        warehouse.root,
        "--data",
        tables.folder,
        "--watchlist",
        landing,
    ]
    cli.main(["update", *path_args, "--customer-changes"])
    assert (
        rows(warehouse.read(stored.HIGH_VALUE_ALERTS), "transaction_limit")
        == [(5.0,)] * 3
    )


def test_rejects_payment_source_change_after_first_update(tables, warehouse, landing):
    sources = tables.topic(), landing, tables.cardholders()
    Pipeline(warehouse, counts_traffic=False).update(*sources)
    with pytest.raises(ValueError, match="was first updated with"):
        Pipeline(warehouse, drops_copies=True).update(*sources)


def test_cli_updates_refreshes_and_queries_tables(
    spark, tables, warehouse, landing, capsys
):
    path_args = ["--root", warehouse.root, "--data", tables.folder]
    cli.main(
        ["update", *path_args, "--watchlist", landing, "--quarantine", "--drop-copies"]
    )
    assert rows(warehouse.read(stored.QUARANTINE), "raw_value") == [("junk",)]

    for day in ("2025-03-09", "2025-03-06"):
        cli.main(["dashboard", *path_args, "--as-of", day, "--database", "monitoring"])
    active_df = spark.table(
        f"monitoring.{dashboard.get_widget_table('active_fraud_alerts').sql_name}"
    )
    assert rows(active_df, "active_alerts") == [(1,)]

    capsys.readouterr()
    cli.main(
        ["sql", "--root", warehouse.root, "SELECT alert_id FROM gold_fraud_alerts"]
    )
    assert capsys.readouterr().out.count("FRAUD-big-CARD0001") == 1
    cli.main(["tables", "--root", warehouse.root])
    assert stored.FRAUD_ALERTS.comment in capsys.readouterr().out
    cli.main(["tables", "--root", warehouse.root, "--superseded"])
    assert len(capsys.readouterr().out.splitlines()) == 18


def test_cli_lists_and_runs_individual_jobs(spark, tables, tmp_path, capsys):
    cli.main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    tables.add("card_payments", payment())
    run_args = ["run", "transaction_volume", "--data", tables.folder]
    cli.main([*run_args, "--output", f"{tmp_path}/volume"])
    assert rows(spark.read.parquet(f"{tmp_path}/volume")) == [("EUR", 1, 10.0, 10.0)]
    with pytest.raises(SystemExit, match="takes no --as-of"):
        cli.main([*run_args, "--as-of", "2025-03-06"])


def test_rollup_rerun_overwrites_daily_totals(spark, tables, warehouse):
    for day in (0, 0, 1):
        tables.add("card_payments", payment(at(days=day)))
        rollup_df = monitoring.daily_volume_rollup(spark, tables.folder, warehouse.root)
    assert rows(
        rollup_df.filter("grain = 'TOTAL'"), "event_date", "transaction_count"
    ) == [
        (at().date(), 2),
        (at(days=1).date(), 1),
    ]
