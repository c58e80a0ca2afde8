"""Check that streaming jobs keep per-trigger and per-batch overhead low."""

from datetime import timedelta
from random import Random

from tests.builders import cardholder, entry, line, payment, session_settings
from tests.comparison import rows
from tests.costs import measured
from txwatch import tables as stored
from txwatch.plans.alerting import fraud_alerts
from txwatch.sources.watchlist_files import restore_files
from txwatch.streaming import layers
from txwatch.streaming.runner import LiveWarehouse


def test_polling_many_directories_runs_no_tasks_and_detects_new_file(
    spark, tables, tmp_path
):
    def write_watchlist_files(*names: str) -> None:
        # The entries are synthetic test data.
        lines = (
            line(f'{{"watchlist_id": "{name}"}}', f"{name}.json") for name in names
        )
        tables.add("watchlist_lines", *lines)
        restore_files(tables.read("watchlist_lines"), landing_dir)

    landing_dir = str(tmp_path / "landing")
    names = [f"{number:02}" for number in range(41)]
    write_watchlist_files(*names[:-1])
    original_conf = spark.conf.getAll
    with LiveWarehouse(
        spark, str(tmp_path / "root"), timedelta(milliseconds=100)
    ) as live:
        layers.ingest_watchlist(live, landing_dir)
        live.drain()
        with measured(spark) as idle_metrics:
            for _ in range(3):
                live.drain()
        write_watchlist_files(names[-1])
        live.drain()
    assert idle_metrics["numCompleteTasks"] == 0
    assert rows(live.read(stored.RAW_WATCHLIST), "watchlist_id") == [
        (name,) for name in names
    ]
    assert spark.conf.getAll == original_conf


def test_batch_does_not_broadcast_watchlist_that_is_small_only_when_compressed(
    spark, tables
):
    # The cards and reasons are synthetic test data.
    reasons = [Random(seed).randbytes(1_000).hex() for seed in range(25)] * 80
    tables.add("cardholders", cardholder())
    # Spark broadcasts the smaller side of a join, so inflate the payments side with one
    # oversized card number that is not on the watchlist.
    oversized_payment = payment(card_number=Random(0).randbytes(500_000).hex())
    tables.add("card_payments", payment(card_number="7"), oversized_payment)
    entries = (
        entry(str(card), reason_description=reason)
        for card, reason in enumerate(reasons)
    )
    tables.add("watchlist_entries", *entries)
    # The watchlist is under this threshold only when compressed.
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "1m"}
    with session_settings(spark, broadcast_conf), measured(spark) as metrics:
        assert rows(fraud_alerts(spark, tables.folder), "card_number") == [("7",)]
    assert metrics["resultSize"] < sum(map(len, reasons)) / 4
