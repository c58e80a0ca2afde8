"""Tests for scheduled and continuous runs, end-of-day processing, rebuilds and erasure."""

import json
import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from tests.builders import at, cardholder, line, message, payment, update
from tests.comparison import rows
from tests.test_outbox import RecordingTransport
from txwatch import cli, dashboard, erasure
from txwatch import tables as stored
from txwatch.plans import networks, updates
from txwatch.schemas import PROCESSING_TIME_COLUMNS
from txwatch.storage.warehouse import Warehouse
from txwatch.streaming.outbox import FRAUD_MAIL, HIGH_VALUE_MAIL
from txwatch.streaming.pipeline import Pipeline
from txwatch.streaming.runner import LiveWarehouse

CUTOFF = datetime(2025, 3, 19)


def make_payment_message(
    name: str, arrival_time: datetime = at(0), time: datetime = at(0), **fields
) -> dict:
    return message(
        payment(time, transaction_id=name, **fields), kafka_timestamp=arrival_time
    )


def make_watchlist_line(card_number: str, arrival_time: datetime = at(0)) -> dict:
    return line(
        json.dumps({"watchlist_id": card_number}), f"{card_number}.json", arrival_time
    )


def ids(warehouse, table) -> list[str]:
    id_column = (
        "alert_id" if "alert_id" in warehouse.read(table).columns else "transaction_id"
    )
    return [record_id for (record_id,) in rows(warehouse.read(table), id_column)]


def expire_superseded(warehouse: Warehouse) -> None:
    """Simulate the retention job by deleting superseded paths under a test-created root."""
    for path in (
        Path(uri.removeprefix("file:")) for uri in warehouse.superseded_paths()
    ):
        if path.is_dir():
            shutil.rmtree(path)
        else:
            path.unlink()


def test_incremental_runs_resume_and_alert_once_all_inputs_arrive(
    tables, warehouse, expect
):
    tables.add("cardholders", cardholder(), cardholder())
    tables.add(
        "card_messages", make_payment_message("a", card_number="A", amount=500.0)
    )
    tables.add("card_messages", make_payment_message("b", CUTOFF, card_number="B"))
    tables.add(
        "watchlist_lines", make_watchlist_line("A", CUTOFF), make_watchlist_line("B")
    )
    options = {"columns": "run_number alert_id alert_count", "root": warehouse.root}
    initial_alerts = [(1, "ALERT-a", 2), (2, "FRAUD-a-A", 2), (2, "FRAUD-b-B", 2)]
    expect("incremental_update", *initial_alerts, **options)
    tables.add("card_messages", make_payment_message("c", amount=500.0))
    expect("incremental_update", *initial_alerts, (4, "ALERT-c", 2), **options)


def test_continuous_jobs_pick_up_new_input_and_customer_updates(
    tables, warehouse, expect
):
    tables.add("cardholders", cardholder())
    tables.add("cardholder_updates", update(at(0), limit=5.0, email="new@mail.test"))
    tables.add(
        "card_messages",
        make_payment_message("a", card_number="A"),
        make_payment_message("big", amount=500.0),
    )
    tables.add("card_messages", make_payment_message("b", CUTOFF))
    tables.add("watchlist_lines", make_watchlist_line("A", CUTOFF))
    expect(
        "continuous_alerts",
        (1, "ALERT-big", "C1@mail.test"),
        (2, "ALERT-b", "new@mail.test"),
        (2, "FRAUD-a-A", "new@mail.test"),
        columns="wave alert_id customer_email",
        root=warehouse.root,
    )
    replay_warehouse = Warehouse(warehouse.spark, f"{warehouse.root}/replay/waves")
    assert ids(replay_warehouse, HIGH_VALUE_MAIL.deliveries) == ["ALERT-b", "ALERT-big"]
    assert not warehouse.spark.streams.active


def test_query_failure_stops_continuous_pipeline(spark, tables, tmp_path):
    tables.add("cardholders", cardholder())
    tables.add("card_messages", make_payment_message("big", amount=500.0))
    failing_df = tables.cardholders().withColumn(
        "email", raise_error("no access").cast("string")
    )
    (tmp_path / "landing").mkdir()
    with pytest.raises(StreamingQueryException, match="no access"):
        with LiveWarehouse(spark, None, timedelta(seconds=0.2)) as live_warehouse:
            Pipeline(live_warehouse).update(
                tables.topic(), f"{tmp_path}/landing", failing_df
            )
            live_warehouse.run_until(Event())
    assert not spark.streams.active


def test_monitoring_cycle_reports_merged_customers_and_repaired_counts(
    spark, tables, warehouse
):
    def run_cycle() -> dict:
        as_of = at(days=1).replace(tzinfo=UTC)
        summary_df = updates.monitoring_cycle(
            spark, tables.folder, warehouse.root, as_of
        )
        return {dataset: tuple(metrics) for dataset, *metrics in rows(summary_df)}

    online_fields = {"payment_channel": "ONLINE"}
    tables.add("cardholders", cardholder())
    tables.add("cardholder_updates", update(at(0), risk_score=99))
    tables.add(
        "card_messages",
        make_payment_message("a", card_number="A", **online_fields),
        make_payment_message("clock", time=at(30)),
    )
    tables.add(
        "card_messages",
        make_payment_message("late", CUTOFF, card_number="B", **online_fields),
    )
    tables.add("watchlist_lines", make_watchlist_line("B"))
    first_summary = run_cycle()
    assert len(first_summary) == 19
    assert first_summary["transactions_per_minute"] == (1, 2)
    assert (first_summary["high_risk_customers"], first_summary["fraud_rings"]) == (
        (1, 99),
        (2, 2),
    )
    distances_df = networks.watchlist_distance(spark, warehouse.root)
    assert rows(distances_df) == [("A", 1, "B"), ("B", 0, "B")]

    tables.add("card_messages", make_payment_message("next", CUTOFF, at(60)))
    assert run_cycle()["transactions_per_minute"] == (2, 3)
    counts_df = warehouse.read(stored.MINUTE_COUNTS).drop("window_end")
    assert sorted(rows(counts_df)) == [(at(0), 2), (at(30), 1)]
    cli.main(["dashboard", "--root", warehouse.root, "--data", tables.folder])
    high_risk_df = warehouse.read(dashboard.get_widget_table("high_risk_customers"))
    assert rows(high_risk_df, "risk_score") == [(99,)]


def test_rebuild_applies_new_rule_to_historical_and_new_data(spark, tables, warehouse):
    tables.add("cardholders", cardholder())
    tables.add("watchlist_lines", make_watchlist_line("CARD0001"))
    tables.add(
        "card_messages",
        make_payment_message("paid"),
        make_payment_message("refund", amount=-5.0),
    )
    tables.add(
        "card_messages", make_payment_message("clock", time=at(6), card_number="OTHER")
    )
    updates.full_update(spark, tables.folder, warehouse.root)
    failing_df = tables.cardholders().withColumn(
        "email", raise_error("no access").cast("string")
    )
    with pytest.raises(StreamingQueryException, match="no access"):
        Pipeline(warehouse).rebuild(updates.STRICT_RULES, failing_df)
    assert ids(warehouse, stored.PAYMENTS) == ["clock", "paid", "refund"]

    report_df = updates.reprocess_history(spark, tables.folder, warehouse.root)
    assert report_df.count() == 10
    assert rows(report_df.filter("removed_rows + added_rows > 0")) == [
        ("clean_transactions", 3, 2, 1, 0),
        ("fraud_alerts", 2, 1, 1, 0),
        ("sliding_count", 1, 1, 1, 1),
        ("tumbling_count", 1, 1, 1, 1),
    ]
    tables.add(
        "card_messages",
        make_payment_message("new"),
        make_payment_message("new refund", amount=-5.0),
    )
    updates.full_update(spark, tables.folder, warehouse.root)
    assert ids(warehouse, stored.PAYMENTS) == ["clock", "new", "paid"]
    delivered_ids = [f"FRAUD-{txn_id}-CARD0001" for txn_id in ("new", "paid", "refund")]
    assert ids(warehouse, FRAUD_MAIL.deliveries) == delivered_ids


def test_erasure_permanently_removes_customer_from_retained_files(
    spark, tables, warehouse, expect, monkeypatch
):
    erased_fields = {"customer_id": "GONE", "amount": 500.0}
    tables.add("cardholders", *map(cardholder, ["C1", "GONE", "GONE", None]))
    tables.add("cardholder_updates", update(at(0), "DELETE"), update(at(1)))
    tables.add("cardholder_updates", update(at(0), "DELETE", customer_id="GONE"))
    tables.add("watchlist_lines", make_watchlist_line("CARD0001"))
    tables.add(
        "card_messages",
        make_payment_message("x", **erased_fields),
        make_payment_message("y", card_number="LATER", **erased_fields),
    )
    tables.add("card_messages", message("junk", message_key=b"GONE"), message("junk"))
    tables.add(
        "card_messages",
        make_payment_message("stays", card_number="LATER", amount=500.0),
    )

    def fail_on_fraud_alerts(
        warehouse, table, to_remove, original_remove=erasure._remove
    ):
        if table == stored.FRAUD_ALERTS:
            raise OSError("interrupted")
        original_remove(warehouse, table, to_remove)

    expected_counts = {
        "cardholders": (2, 2),
        "ingest_transaction_messages": (3, 2),
        "quarantine_transactions": (1, 1),
        "clean_transactions": (2, 1),
        "fraud_alerts": (2, 0),
        "high_value_alerts": (4, 1),
        "fraud_notification_sink": (1, 0),
        "high_value_notification_sink": (2, 1),
    }
    expect(
        "erase_customers",
        *((name, *counts) for name, counts in expected_counts.items()),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(erasure, "_remove", fail_on_fraud_alerts)
        updates.erase_customers(spark, tables.folder, warehouse.root)
    retry_counts = (
        (name, 2 * (name == "fraud_alerts"), remaining)
        for name, (_, remaining) in expected_counts.items()
    )
    expect("erase_customers", *retry_counts, root=warehouse.root)

    expire_superseded(warehouse)
    for file in Path(warehouse.root.removeprefix("file:")).rglob("*.parquet"):
        assert "GONE" not in str(pq.read_table(file).to_pylist())

    tables.add("watchlist_lines", make_watchlist_line("LATER"))
    tables.add(
        "card_messages", make_payment_message("new", card_number="OTHER", amount=500.0)
    )
    for job in (updates.full_update, updates.reprocess_history, updates.full_update):
        job(spark, tables.folder, warehouse.root)
        expire_superseded(warehouse)
        assert ids(warehouse, stored.PAYMENTS) == ["new", "stays"]
        assert ids(warehouse, stored.FRAUD_ALERTS) == ["FRAUD-stays-LATER"]
        assert ids(warehouse, HIGH_VALUE_MAIL.deliveries) == [
            "ALERT-new",
            "ALERT-stays",
        ]


def test_fixed_clock_sets_processing_time_in_every_layer(tables, warehouse, tmp_path):
    tables.add("cardholders", cardholder())
    tables.add("card_messages", make_payment_message("big", amount=500.0))
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/list.json").write_text(
        make_watchlist_line("CARD0001")["line_text"]
    )
    pipeline = Pipeline(
        warehouse, counts_traffic=False, clock=CUTOFF.replace(tzinfo=UTC)
    )
    pipeline.update(tables.topic(), f"{tmp_path}/landing", tables.cardholders())
    timestamps = [
        rows(df, column)
        for df in map(warehouse.read, warehouse.tables())
        for column in set(PROCESSING_TIME_COLUMNS) & set(df.columns)
    ]
    assert timestamps == [[(CUTOFF,)]] * 7


def test_cli_runs_erasure_rebuild_and_end_of_day(tables, warehouse, tmp_path):
    tables.add("cardholders", cardholder(), cardholder("GONE"))
    tables.add(
        "card_messages",
        make_payment_message("a"),
        make_payment_message("b", currency=None),
        make_payment_message("c", customer_id="GONE"),
    )
    rule = {
        "name": "has_currency",
        "condition": "currency IS NOT NULL",
        "action": "drop",
    }
    (tmp_path / "rules.json").write_text(json.dumps([rule]))
    (tmp_path / "ids.txt").write_text("GONE\n")
    (tmp_path / "landing").mkdir()
    path_args = ["--root", warehouse.root, "--data", tables.folder]
    source_args = ["--watchlist", f"{tmp_path}/landing"]
    cli.main(["update", *path_args, *source_args, "--erase", f"{tmp_path}/ids.txt"])
    cli.main(["rebuild", *path_args, "--rules", f"{tmp_path}/rules.json"])
    cli.main(["close-day", *path_args])
    volume_df = warehouse.read(dashboard.get_widget_table("transaction_volume"))
    assert rows(volume_df) == [("EUR", 1, 10.0, 10.0)]


def test_email_delayed_by_outage_is_sent_after_rebuild(spark, tables, warehouse):
    tables.add("cardholders", cardholder())
    tables.add("card_messages", make_payment_message("big", amount=500.0))
    with pytest.raises(StreamingQueryException, match="the relay is down"):
        updates.full_update(
            spark, tables.folder, warehouse.root, RecordingTransport(is_down=True)
        )
    Pipeline(warehouse).rebuild(updates.STRICT_RULES, tables.cardholders())
    updates.full_update(
        spark, tables.folder, warehouse.root, transport := RecordingTransport()
    )
    assert transport.handed == [("ALERT-big", 1)]
