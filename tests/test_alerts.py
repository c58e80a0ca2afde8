"""Tests for payment alert conditions and the state that alert jobs persist between runs."""

import pytest

from tests.builders import at, cardholder, entry, payment, session_settings
from tests.comparison import rows
from txwatch import tables as stored
from txwatch.functions.times import HOUR
from txwatch.operators import alerts, skew
from txwatch.operators.alerts import MatchConfig
from txwatch.plans import alerting
from txwatch.streaming import progress
from txwatch.streaming.watchlist_match import get_state_tables


def test_alerts_only_when_amount_exceeds_known_limit(spark, tables):
    tables.add("cardholders", cardholder(last_name=None), cardholder("NO_LIMIT", None))
    tables.add(
        "card_payments",
        payment(transaction_id="above", amount=100.01, status="DECLINED"),
        payment(transaction_id="nan", amount=float("nan")),
        payment(amount=100.0),
        payment(amount=None),
        payment(amount=900.0, customer_id="NO_LIMIT"),
        payment(amount=900.0, customer_id="c1"),
    )
    alert_rows = rows(
        alerting.high_value_alerts(spark, tables.folder), "alert_id", "customer_name"
    )
    assert alert_rows == [("ALERT-above", "Robin"), ("ALERT-nan", "Robin")]


def test_each_run_reloads_cardholders(spark, tables, warehouse):
    tables.add("card_payments", payment(transaction_id="unknown", amount=500.0))
    alerting.high_value_alerts(spark, tables.folder, warehouse.root)
    tables.add("cardholders", cardholder())
    tables.add("card_payments", payment(transaction_id="known", amount=500.0))
    alerts_df = alerting.high_value_alerts(spark, tables.folder, warehouse.root)
    assert rows(alerts_df, "transaction_id") == [("known",)]


@pytest.mark.parametrize(
    ("matching", "reasons"),
    [
        (MatchConfig(), ["future", "inactive", "old"]),
        (MatchConfig(active_only=True), ["future", "old"]),
        (MatchConfig(effective_only=True), ["inactive", "old"]),
        (MatchConfig(within=HOUR), ["future", "inactive"]),
    ],
)
def test_match_config_filters_watchlist_matches(tables, matching, reasons):
    tables.add("card_payments", payment(card_number="ABC"), payment(card_number="abc"))
    tables.add(
        "watchlist_entries",
        entry("abc", at(0), status="inactive", reason_code="inactive"),
        entry("abc", at(60), reason_code="future"),
        entry("abc", at(-61), reason_code="old"),
    )
    matches_df = alerts.watchlist_matches(
        tables.payments(), tables.watchlist(), matching
    )
    assert rows(matches_df, "reason_code") == [(reason,) for reason in reasons]


def test_time_bounded_join_matches_across_bucket_boundaries(tables, as_if_large):
    payment_minutes = range(0, 400, 10)
    entry_minutes = range(0, 400, 25)
    tables.add(
        "card_payments", *(payment(at(m)) for m in payment_minutes), payment(None)
    )
    tables.add(
        "watchlist_entries",
        *(entry(time=at(m)) for m in entry_minutes),
        entry(time=None),
    )
    matches_df = alerts.watchlist_matches(
        tables.payments(),
        tables.watchlist(),
        MatchConfig(within=HOUR),
        skew_from=tables.payments(),
    )
    expected = [
        (at(p), at(e))
        for p in payment_minutes
        for e in entry_minutes
        if abs(p - e) <= 60
    ]
    assert sorted(rows(matches_df, "event_time", "effective_from")) == expected


def test_join_matches_in_either_arrival_order_after_shuffle_partitions_increase(
    spark, tables, warehouse
):
    def run_job(num_partitions: int) -> list[tuple]:
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return rows(
                alerting.fraud_alerts(spark, tables.folder, warehouse.root), "alert_id"
            )

    tables.add("cardholders", cardholder())
    tables.add("card_payments", payment(transaction_id="early", card_number="A"))
    tables.add("watchlist_entries", entry("b"))
    assert run_job(num_partitions=2) == []
    duplicate_payments = (
        payment(transaction_id="late", card_number="B") for _ in range(5)
    )
    tables.add("card_payments", *duplicate_payments)
    tables.add("watchlist_entries", entry("a"))
    expected = [("FRAUD-early-A",)] + [("FRAUD-late-B",)] * 5
    assert run_job(num_partitions=50) == expected
    assert run_job(num_partitions=50) == expected


def test_time_bounded_join_evicts_expired_state(spark, tables, warehouse):
    for day in (0, 5, 6):
        tables.add("card_payments", payment(at(days=day)))
        tables.add("watchlist_entries", entry(time=at(days=day)))
        matches_df = alerting.time_bounded_matches(spark, tables.folder, warehouse.root)
    day_pairs = [(0, 0), (5, 5), (5, 6), (6, 5), (6, 6)]
    expected = [
        (at(days=payment_day), at(days=entry_day))
        for payment_day, entry_day in day_pairs
    ]
    assert sorted(rows(matches_df, "event_time", "effective_from")) == expected
    progress_df = progress.read_batch_progress(warehouse).filter(
        f"table = '{stored.NEAR_MATCHES.name}'"
    )
    assert progress_df.filter("state_rows_removed > 0").count() == 1


def test_join_counts_late_rows_and_omits_payment_details_from_state(
    spark, tables, warehouse
):
    tables.add("cardholders", cardholder())
    for minute in (60, 61, 55):
        tables.add("card_payments", payment(at(minute)))
        tables.add("watchlist_entries", entry(time=at(minute)))
        alerts_df = alerting.fraud_alerts(spark, tables.folder, warehouse.root)
    assert alerts_df.count() == 4
    counters = dict(rows(progress.counters(warehouse), "counter", "value"))
    assert counters["late_payments"] == counters["late_entries"] == 1
    assert counters["kept_payments"] == counters["kept_entries"] == 2
    state_columns = warehouse.read(get_state_tables(stored.FRAUD_ALERTS)[0]).columns
    assert [name for name in state_columns if "kafka" not in name] == [
        "card_number",
        "event_time",
    ]


def test_salts_card_that_becomes_hot_key_in_later_run(
    spark, tables, warehouse, as_if_large, monkeypatch
):
    def spy_salts_per_key(hot_keys, keys, salts_per_key=skew.salts_per_key):
        salt_counts[tuple(keys)] = max(hot_keys.values())
        return salts_per_key(hot_keys, keys)

    salt_counts = {}
    tables.add("cardholders", cardholder())
    tables.add("watchlist_entries", entry())
    alerting.fraud_alerts(spark, tables.folder, warehouse.root)
    tables.add("card_payments", *(payment(at(seconds=second)) for second in range(500)))
    monkeypatch.setattr(skew, "salts_per_key", spy_salts_per_key)
    assert alerting.fraud_alerts(spark, tables.folder, warehouse.root).count() == 500
    assert salt_counts["card_number",] >= 32 and salt_counts["customer_id",] >= 32
