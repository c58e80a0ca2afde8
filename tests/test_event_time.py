"""Tests for window finalization, late data handling and streaming state across job restarts."""

from datetime import UTC, datetime

import pytest

from tests.builders import at, entry, payment, session_settings
from tests.comparison import collect_records, rows
from txwatch import tables as stored
from txwatch.plans import detection, traffic
from txwatch.streaming.runner import QUICK_LOCAL_CHECKPOINTS


@pytest.fixture
def feed(spark, tables, warehouse):
    """Append payments at the given minutes, resume a job, and return its full output table."""

    def run_job(job, *minutes: float | None):
        event_times = (None if minute is None else at(minute) for minute in minutes)
        tables.add("card_payments", *map(payment, event_times))
        return job(spark, tables.folder, warehouse.root)

    return run_job


def arrival_time_for_run(run_number: int) -> datetime:
    """Return an arrival timestamp that the replay jobs assign to the given run."""
    return datetime(2025, 3, 8 + run_number, 12, tzinfo=UTC)


def test_tumbling_window_is_written_once_on_close(feed):
    def run_counts(*minutes: float | None) -> dict:
        return dict(rows(feed(traffic.tumbling_count, *minutes).drop("window_end")))

    assert run_counts(0, 0.99, 1, 6, None) == {at(0): 2}
    assert run_counts(0.5, 1.5, 20) == {at(0): 2, at(1): 2, at(6): 1}
    assert run_counts() == {at(0): 2, at(1): 2, at(6): 1}


def test_late_payment_counts_only_in_open_sliding_windows(feed):
    feed(traffic.sliding_count, 0, 7)
    counts_df = feed(traffic.sliding_count, 0.5, 10)
    assert dict(rows(counts_df.drop("window_start"))) == {
        at(end): 1 if end <= 2 else 2 for end in range(1, 6)
    }


def test_velocity_windows_stay_open_across_restarts_and_close_once(feed):
    def run_alerts(*minutes: float) -> list[tuple]:
        alerts_df = feed(detection.card_velocity_alerts, *minutes)
        return sorted(rows(alerts_df, "window_end", "transaction_count"))

    assert run_alerts(0, 0.5, 1) == []
    assert run_alerts(1, 1.5, 8) == [(at(2), 5), (at(3), 5)]
    expected = [(at(2), 5), (at(3), 5), (at(4), 6), (at(5), 6)]
    assert run_alerts(0.1, 60) == expected
    assert run_alerts(0, 0, 0, 0, 0) == expected


def test_session_continues_across_restarts(feed):
    assert feed(detection.card_sessions, 0, 30).isEmpty()
    sessions_df = feed(detection.card_sessions, 60, 90.01, 200)
    assert rows(
        sessions_df, "first_payment_at", "last_payment_at", "transaction_count"
    ) == [
        (at(0), at(60), 3),
        (at(90.01), at(90.01), 1),
    ]


def test_sessions_at_or_before_unix_epoch_are_retained(spark, tables):
    year_1900 = datetime(1900, 1, 1)
    pre_epoch = datetime(1969, 12, 31, 23, 30)
    epoch = datetime(1970, 1, 1)
    tables.add("card_payments", *map(payment, (year_1900, pre_epoch, epoch, at(0))))
    sessions_df = detection.card_sessions(spark, tables.folder)
    session_bounds = rows(sessions_df, "first_payment_at", "last_payment_at")
    assert session_bounds == [(year_1900, year_1900), (pre_epoch, epoch)]


def test_window_report_counts_all_input_rows_and_closed_windows(spark, tables):
    arrivals = [(0, 1), (10, 1), (0.5, 2), (20, 2), (30, 3)]
    tables.add(
        "card_payments",
        *(payment(at(m), kafka_timestamp=arrival_time_for_run(n)) for m, n in arrivals)
    )
    tables.add("card_payments", payment(None, kafka_timestamp=arrival_time_for_run(3)))
    batches = collect_records(traffic.watermarked_windows(spark, tables.folder))
    assert [batch["input_rows"] for batch in batches if batch["input_rows"]] == [
        2,
        2,
        2,
    ]
    closed_counts = [
        (b["watermark"], b["minutes_closed"]) for b in batches if b["minutes_closed"]
    ]
    assert closed_counts == [(at(5), 1), (at(15), 1), (at(25), 1)]


@pytest.mark.parametrize("tasks", ["4", "16"])
def test_stream_join_reports_dropped_rows_and_state_size(
    spark, tables, warehouse, tasks
):
    payment_arrivals = [
        (at(60), 1),
        (at(0), 2),
        (at(55), 3),
        (at(0), 3),
        (at(56), 3),
        (None, 3),
    ]
    watchlist_arrivals = [(at(70), 1), (at(10), 3)]
    tables.add(
        "card_payments",
        *(
            payment(t, kafka_timestamp=arrival_time_for_run(n))
            for t, n in payment_arrivals
        )
    )
    entries = (
        entry(time=t, ingestion_timestamp=arrival_time_for_run(n))
        for t, n in watchlist_arrivals
    )
    tables.add("watchlist_entries", *entries)
    with session_settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        report_df = traffic.join_state(spark, tables.folder, warehouse.root)
    assert rows(report_df) == [
        (1, 2, 0, 0, 1, 1),
        (2, 1, 0, 0, 2, 1),
        (3, 5, 2, 1, 4, 1),
    ]
    assert rows(warehouse.read(stored.REPLAYED_MATCHES), "run_number") == [
        (1,),
        (2,),
        (3,),
        (3,),
    ]


def test_window_count_repair_is_idempotent(spark, tables, warehouse):
    arrivals = [(0, 1), (2, 1), (60, 1), (0, 3), (1, 3)]
    tables.add(
        "card_payments",
        *(payment(at(m), kafka_timestamp=arrival_time_for_run(n)) for m, n in arrivals)
    )
    changes_df = traffic.repair_window_counts(spark, tables.folder, warehouse.root)
    assert rows(changes_df, "window_start", "change_type") == [
        (at(0), "UPDATE"),
        (at(1), "INSERT"),
    ]
    assert traffic.repair_window_counts(spark, tables.folder, warehouse.root).isEmpty()
    repaired_df = warehouse.read(stored.REPAIRED_COUNTS).drop("window_end")
    assert rows(repaired_df) == [(at(0), 2), (at(1), 1), (at(2), 1)]


def test_replay_on_existing_root_processes_new_rows_in_additional_run(
    tables, warehouse, expect
):
    tables.add("watchlist_entries", entry(time=at(0)))
    tables.add(
        "card_payments",
        payment(at(0), transaction_id="a"),
        payment(at(9), card_number="X"),
    )
    counts = [(at(0), at(1), 1, 1)]
    matches = [(1, "a", "CARD0001", 1)]
    expect("late_rows_in_windows", *counts, root=warehouse.root)
    expect("late_rows_in_join", *matches, root=warehouse.root)
    tables.add("watchlist_entries", entry(time=at(0)))
    tables.add("card_payments", payment(at(20), card_number="X"))
    expect("late_rows_in_windows", *counts, (at(9), at(10), 1, 4), root=warehouse.root)
    expect("late_rows_in_join", *matches, (4, "a", "CARD0001", 1), root=warehouse.root)


def test_counts_resume_with_default_checkpoint_settings(spark, feed):
    with session_settings(spark, QUICK_LOCAL_CHECKPOINTS):
        for setting in QUICK_LOCAL_CHECKPOINTS:
            spark.conf.unset(setting)
        feed(traffic.tumbling_count, 0)
        assert rows(feed(traffic.tumbling_count, 0.5, 6), "transaction_count") == [(2,)]
