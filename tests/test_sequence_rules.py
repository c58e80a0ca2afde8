"""Tests for payment sequence rules and their alert changelog."""

from tests.builders import at, cardholder, payment
from tests.comparison import rows
from txwatch.plans import detection
from txwatch.streaming.sequence_rules import CountryHops


def test_late_payment_retracts_superseded_alert(spark, tables, warehouse):
    tables.add(
        "card_payments",
        payment(at(0)),
        payment(at(30), country="FR", transaction_id="B"),
    )
    detection.country_hop_alerts(spark, tables.folder, warehouse.root)
    tables.add("card_payments", payment(at(20), country="FR", transaction_id="A"))
    active_alerts_df = detection.country_hop_alerts(
        spark, tables.folder, warehouse.root
    )
    assert rows(active_alerts_df, "transaction_id") == [("A",)]
    changelog = rows(warehouse.read(CountryHops.ledger), "transaction_id", "change")
    assert changelog == [("A", 1), ("B", -1), ("B", 1)]


def test_duplicate_declines_are_counted_once(spark, tables):
    def decline(minute: float, transaction_id: str) -> dict:
        return payment(at(minute), status="DECLINED", transaction_id=transaction_id)

    declines = decline(8, "a"), decline(9, "b"), decline(11, "b"), decline(13, "c")
    tables.add(
        "card_payments", *declines, *(payment(at(minute)) for minute in (13, 18, 18.01))
    )
    alerts = detection.card_testing_alerts(spark, tables.folder)
    assert rows(alerts, "event_time", "declined_before", "first_decline_at") == [
        (at(18), 3, at(8))
    ]


def test_redelivered_payments_produce_one_duplicate_charge_pair(
    spark, tables, as_if_large
):
    duplicates = [payment(at(0), transaction_id="a") for _ in range(500)]
    other_payments = payment(at(2), transaction_id="b"), payment(
        at(4.01), transaction_id="c"
    )
    tables.add("card_payments", *duplicates, *other_payments)
    pairs_df = detection.duplicate_charges(spark, tables.folder)
    assert rows(pairs_df, "transaction_id_a", "transaction_id_b") == [("a", "b")]


def test_consecutive_identical_charges_form_one_group(spark, tables, as_if_large):
    identical_charges = [payment(at(2 * (n // 10))) for n in range(500)]
    redelivered = [payment(at(100.01), transaction_id="once") for _ in range(3)]
    tables.add(
        "card_payments", *identical_charges, *redelivered, payment(at(99), amount=11.0)
    )
    groups_df = detection.duplicate_charge_groups(spark, tables.folder)
    assert rows(groups_df) == [
        ("CARD0001", "M1", 10.0, "EUR", at(0), at(98), 500, 4990.0)
    ]


def test_continuous_alerts_notify_once_per_cooldown(spark, tables, as_if_large):
    tables.add("cardholders", cardholder())
    tables.add("card_payments", *(payment(at(25 * n), amount=500.0) for n in range(60)))
    notified_df = detection.alert_cooldown(spark, tables.folder)
    suppressed_counts = sorted(rows(notified_df, "event_time", "suppressed_count"))
    assert suppressed_counts == [(at(75 * n), 2) for n in range(20)]
