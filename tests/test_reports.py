"""Check customer, merchant and rule reports against hand-computed results."""

import pytest

from tests.builders import at, cardholder, entry, message, payment


def make_label(transaction_id: str, is_fraud: bool, minute: int = 0) -> dict:
    return {
        "transaction_id": transaction_id,
        "is_fraud": is_fraud,
        "decided_at": at(minute),
    }


@pytest.fixture
def cases(tables):
    """Seed one transaction that triggers both rules, one per rule, and two that trigger neither."""
    customers = cardholder(), cardholder(limit=200.0, risk_score=30)
    inactive_customer = cardholder("IDLE", None, risk_score=None, customer_segment=None)
    tables.add("cardholders", *customers, inactive_customer, cardholder(None))
    tables.add(
        "watchlist_entries",
        *[entry("L", reported_by="R", ingestion_timestamp=at(90))] * 2,
    )
    tables.add(
        "card_payments",
        payment(at(1), transaction_id="both", card_number="L", amount=400.0),
        payment(at(2), transaction_id="both", card_number="L", amount=400.0),
        payment(
            at(2),
            transaction_id="listed",
            card_number="L",
            status="DECLINED",
            country=None,
        ),
        payment(
            None, transaction_id="large", amount=150.0, merchant_id="M2", country="FR"
        ),
        payment(at(3), transaction_id="missed", merchant_id="M2", amount=25.0),
        payment(
            at(4),
            transaction_id="stranger",
            card_number="L",
            customer_id="X",
            amount=900.0,
        ),
    )
    tables.add(
        "fraud_labels",
        *(make_label("both", True), make_label("both", False)),
        *(make_label("listed", True), make_label("listed", False, minute=1)),
        *(
            make_label("missed", True),
            make_label("stranger", False),
            make_label("unseen", True),
        ),
    )


def test_risk_profile_counts_each_payment_and_alert_id_once(cases, expect):
    expect(
        "customer_risk_profile",
        ("C1", 30, 5, 1, 2, 2, 2, 2, at(3)),
        ("IDLE", None, 0, 0, 0, 0, 0, 0, None),
    )


def test_digest_excludes_payments_with_null_timestamp(cases, expect):
    expect(
        "customer_alert_digest",
        ("C1", at().date(), 2, 1, 1, at(1), at(2), ["both", "listed"]),
    )


def test_digest_lists_five_latest_transactions(tables, expect):
    tables.add("cardholders", cardholder())
    high_value_payments = (
        payment(at(n), transaction_id=str(n), amount=500.0) for n in range(7)
    )
    tables.add("card_payments", *high_value_payments)
    expect(
        "customer_alert_digest",
        ("C1", at().date(), 0, 7, 0, at(0), at(6), list("65432")),
    )


def test_merchant_alert_rates_count_payments_not_alerts(cases, expect):
    expect(
        "merchant_alert_rates",
        ("M1", 4, 3, 2, 3, 0.75, 1.125),
        ("M2", 2, 0, 1, 1, 0.5, 0.75),
    )


def test_rule_metrics_use_latest_label_and_resolve_ties_as_fraud(cases, expect):
    expect(
        "alert_rule_quality",
        ("WATCHLIST", 1, 1, 1, 1, 0.5, 0.5),
        ("HIGH_VALUE", 1, 0, 1, 2, 1.0, 0.5),
        ("EITHER", 1, 1, 1, 1, 0.5, 0.5),
        ("BOTH", 1, 0, 1, 2, 1.0, 0.5),
    )
    expect("missed_fraud_losses", ("RETAIL", "EUR", 2, 1, 425.0, 25.0))
    columns = "reported_by listed_ids mean_delay_hours paying_cards fraud_cards confirmed_share"
    expect("watchlist_source_quality", ("R", 1, 1.5, 1, 1, 1.0), columns=columns)


def test_limit_backtest_covers_all_segments_and_does_not_alert_at_exact_limit(
    cases, expect
):
    alerts_by_factor = {0.25: 6, 0.5: 6, 1.0: 5, 2.0: 2, 4.0: 0}
    expect(
        "limit_backtest",
        *(
            ("STANDARD", factor, count, min(count, 1))
            for factor, count in alerts_by_factor.items()
        ),
        *((None, factor, 0, 0) for factor in alerts_by_factor),
    )


def test_unknown_customer_report_counts_watchlisted_payments(cases, expect):
    expect("unknown_customer_payments", ("X", 1, 1, 1, at(4), at(4)))


def test_alert_rule_joins_and_filters(cases, expect):
    matched = ["both", "both", "listed", "stranger"]
    expect("match_watchlist", *zip(matched * 2), columns="transaction_id")
    joined = [
        (txn, limit)
        for txn in (*matched[:3], "large", "missed")
        for limit in (100.0, 200.0)
    ]
    over_limit = [*(row for row in joined if row[0] == "both"), ("large", 100.0)]
    columns = "transaction_id transaction_limit"
    expect("enrich_inner", *joined, columns=columns)
    expect("enrich_left", *joined, ("stranger", None), columns=columns)
    expect("over_limit", *over_limit, columns=columns)


def test_exposure_window_is_seven_days_before_first_watchlist_entry(tables, expect):
    tables.add(
        "watchlist_entries", *map(entry, "ABCD"), entry("C", at(5)), entry("A", None)
    )
    times = [
        at(days=-7),
        at(microseconds=-1),
        at(0),
        at(days=-7, microseconds=-1),
        None,
    ]
    payments = (
        payment(time, card_number=card)
        for card, time in zip("ABCDE", times, strict=True)
    )
    tables.add(
        "card_payments", *payments, payment(at(-1), card_number="A", merchant_id="M2")
    )
    expect("common_point_of_purchase", ("M1", 4, 2, 0.5, 0.5 / 0.6))


def test_offset_audit_orders_by_offset_within_each_partition(tables, expect):
    tables.add(
        "card_messages",
        message("é", kafka_offset=2**33 + 5, kafka_timestamp=at(1)),
        message(None, kafka_offset=2**33, kafka_timestamp=at(2)),
        message("ab", kafka_offset=2**33 + 1, kafka_timestamp=at(2)),
        message(None, kafka_partition=1, kafka_offset=7),
    )
    expect(
        "topic_offset_audit",
        (0, 3, 2**33, 2**33 + 5, 1, 3, 1, 4),
        (1, 1, 7, 7, 0, 0, 0, 0),
    )


def test_slower_stream_sets_watermark_and_ties_resolve_to_payments(tables, expect):
    tables.add("card_payments", payment(at(10)), payment(at(130)))
    tables.add("watchlist_entries", entry(time=at(10), ingestion_timestamp=at(60)))
    expect(
        "dual_watermark",
        (at(0), at(5), None, None, None),
        (at(60), at(5), at(5), at(5), "PAYMENTS"),
        (at(120), at(125), at(5), at(5), "WATCHLIST"),
    )


def test_late_payment_is_dropped_once_earlier_batch_closes_its_window(tables, expect):
    events = [
        (at(16), 0),
        (at(-999), 0),
        (at(0), 1),
        (at(0.5), 1),
        (at(14), 1),
        (None, 1),
    ]
    tables.add(
        "card_payments",
        *(payment(t, silver_ingestion_timestamp=at(n)) for t, n in events),
    )
    dropped = {1: (3, 2), 5: (2, 1), 15: (2, 1), 60: (0, 0), 360: (0, 0), 1440: (0, 0)}
    expect(
        "watermark_delay_backtest",
        *((d, 5, n, w, n / 5) for d, (n, w) in dropped.items()),
    )


def test_spike_requires_five_payments_and_over_three_times_prior_hour_mean(
    tables, expect
):
    counts = {0: 100, 60: 5, 61: 5, 200: 4, 300: 9}
    tables.add(
        "card_payments", *(payment(at(m)) for m, n in counts.items() for _ in range(n))
    )
    expect("traffic_spikes", (at(0), 100, 0.0), (at(61), 5, 5 / 60))
