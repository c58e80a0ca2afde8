"""Tests for each dashboard widget, covering ties, nulls, duplicates and boundary values."""

from datetime import UTC

import pytest

from tests.builders import at, cardholder, entry, payment
from tests.comparison import assert_same_rows, rows
from txwatch import dashboard
from txwatch.plans import monitoring
from txwatch.plans.catalog import JOBS

NAN, INF = float("nan"), float("inf")
NEXT_DAY = at(days=1).replace(tzinfo=UTC)


@pytest.fixture
def purchases(tables):
    tables.add(
        "card_payments",
        payment(amount=0.1),
        payment(
            amount=0.2, payment_channel="pos", is_international=True, status="DECLINED"
        ),
        payment(amount=NAN, merchant_category=None, is_international=None),
        payment(None, amount=None, currency=None),
    )


@pytest.fixture
def alerts(tables):
    """Seed two customer rows, two entries for card A and one for B: 4 + 4 + 2 + 2 fraud alerts."""
    tables.add("cardholders", cardholder(), cardholder(limit=400.0))
    tables.add("watchlist_entries", entry("a"), entry("A", risk_level=None), entry("B"))
    tables.add(
        "card_payments",
        payment(at(0), transaction_id="T", card_number="A", amount=500.0),
        payment(
            at(days=1), transaction_id="T", card_number="A", amount=400.0, city="South"
        ),
        payment(at(microseconds=1), card_number="B", city=None),
        payment(None, card_number="B", amount=101.0, device_id=None, country="de"),
        payment(at(1), card_number="A", customer_id="UNKNOWN", amount=500.0),
        payment(at(1), card_number="a"),
    )


def test_volumes_count_all_payments_but_sum_only_finite_amounts(purchases, expect):
    expect("transaction_volume", ("EUR", 3, 0.3, 0.15), (None, 1, None, None))
    expect(
        "merchant_category_volume",
        ("RETAIL", "EUR", 2, 0.3),
        (None, "EUR", 1, None),
        ("RETAIL", None, 1, None),
    )
    expect(
        "payment_channel_breakdown",
        ("POS", "EUR", 2, 0.1),
        ("pos", "EUR", 1, 0.2),
        ("POS", None, 1, None),
    )
    expect(
        "international_split",
        ("DOMESTIC", 2, 0.5),
        ("INTERNATIONAL", 1, 0.25),
        ("UNKNOWN", 1, 0.25),
    )


def test_rollup_distinguishes_null_category_from_subtotal(purchases, expect):
    totals = [
        ("DETAIL", "RETAIL", "POS", 1, 0, 0.1),
        ("DETAIL", "RETAIL", "pos", 1, 1, 0.2),
        ("DETAIL", None, "POS", 1, 0, None),
        ("CATEGORY", "RETAIL", None, 2, 1, 0.3),
        ("CATEGORY", None, None, 1, 0, None),
        ("CHANNEL", None, "POS", 2, 0, 0.1),
        ("CHANNEL", None, "pos", 1, 1, 0.2),
        ("TOTAL", None, None, 3, 1, 0.3),
    ]
    expect("daily_volume_rollup", *((at().date(), "EUR", *total) for total in totals))


def test_amount_buckets_include_lower_bound(tables, expect):
    amounts = [None, NAN, -INF, -0.01, 0.0, 49.99, 50.0, 499.99, 500.0, INF]
    tables.add("card_payments", *(payment(amount=amount) for amount in amounts))
    expect(
        "amount_distribution",
        (-1, None, None, 2),
        (0, None, 0.0, 2),
        (1, 0.0, 50.0, 2),
        (2, 50.0, 100.0, 1),
        (10, 450.0, 500.0, 1),
        (11, 500.0, None, 2),
    )


def test_top_merchants_break_rank_ties_by_id_and_name_ties_alphabetically(
    tables, expect
):
    names = [None, None, None, "b", "a"]
    tables.add(
        "card_payments", *(payment(merchant_id="Z", merchant_name=n) for n in names)
    )
    tables.add(
        "card_payments",
        *(payment(merchant_id=m, merchant_name=None) for m in "JIHGFEDCBA"),
    )
    tied_rows = (
        (rank, merchant, None, 1) for rank, merchant in enumerate("ABCDEFGHI", 2)
    )
    expect("top_merchants", (1, "Z", "a", 5), *tied_rows)


def test_active_alerts_24h_window_excludes_start_and_includes_end(alerts, expect):
    expect("active_fraud_alerts", (at(days=1), 6), as_of=NEXT_DAY)
    expect("active_high_value_alerts", (at(days=1), 1), as_of=NEXT_DAY)


def test_duplicate_entries_and_customers_fan_out_alerts(alerts, expect):
    expect("alert_severity", ("HIGH", 8), (None, 4))
    expect(
        "alert_distribution",
        ("FRAUD_WATCHLIST_MATCH", 12, 0.75),
        ("HIGH_VALUE_TRANSACTION", 4, 0.25),
    )
    expect(
        "top_watchlist_matches",
        (1, "A", 8, 1, at(days=1)),
        (2, "B", 4, 2, at(microseconds=1)),
    )
    expect("device_alerts", ("D1", 10, 2), (None, 2, 1))
    expect("fraud_alerts_over_time", (at(0), 6), (at(days=1), 4), (None, 2))
    expect(
        "fraud_hotspots",
        ("DE", "Northtown", 4, 1),
        ("DE", "South", 4, 1),
        ("DE", None, 2, 3),
        ("de", "Northtown", 2, 3),
    )


def test_transactions_per_minute_covers_closed_windows_in_past_week(tables, expect):
    week_ago = at(days=-6)
    times = [
        at(days=-6, microseconds=-1),
        week_ago,
        week_ago,
        at(-2, days=1),
        at(-1, days=1),
    ]
    tables.add("card_payments", *map(payment, [*times, at(4, days=1), None]))
    expect(
        "transactions_per_minute", (week_ago, 2), (at(-2, days=1), 1), as_of=NEXT_DAY
    )


def test_customer_widgets_handle_duplicates_nulls_and_boundary_scores(tables, expect):
    tables.add(
        "cardholders",
        *[cardholder("TWICE", risk_score=999, last_name=None, email=None)] * 2,
        cardholder("EDGE", NAN, risk_score=70, customer_segment=None, email=None),
        cardholder("BELOW", 50.0, risk_score=69, customer_segment=None),
        cardholder("ODD", 400.0, risk_score=-3),
        cardholder(None, None, risk_score=None),
    )
    expect("risk_score_distribution", (990, 2), (70, 1), (60, 1), (-10, 1), (None, 1))
    expect("customer_segments", ("STANDARD", 4, 665.0, 200.0), (None, 2, 69.5, 50.0))
    expect(
        "high_risk_customers",
        *[(1, "TWICE", "Robin", None, 999, "STANDARD", 100.0)] * 2,
        (3, "EDGE", "Robin Example", None, 70, None, NAN),
    )


def test_dashboard_refresh_matches_standalone_widget_jobs(
    spark, purchases, alerts, tables, warehouse
):
    counts_df = monitoring.dashboard_refresh(spark, tables.folder, warehouse.root)
    assert counts_df.count() == 18
    for widget, _, row_count in rows(counts_df):
        stored_rows = rows(warehouse.read(dashboard.get_widget_table(widget)))
        assert len(stored_rows) == row_count
        assert_same_rows(stored_rows, rows(JOBS[widget](spark, tables.folder)))
