"""Boundary tests for the fraud pattern rules and stricter screening checks."""

from tests.builders import at, cardholder, entry, payment, update


def make_payment_with_id(transaction_id: str, event_time, **fields) -> dict:
    return payment(event_time, transaction_id=transaction_id, **fields)


def test_country_hop_requires_card_present_payment_in_another_country_within_one_hour(
    tables, expect
):
    tables.add(
        "card_payments",
        make_payment_with_id("home", at(0)),
        make_payment_with_id("online", at(1), country="US", payment_channel="ONLINE"),
        make_payment_with_id("nowhere", at(2), country=None),
        make_payment_with_id("hop", at(60), country="fr", payment_channel="atm"),
        make_payment_with_id("same", at(60), country="FR"),
        make_payment_with_id("slow", at(120, microseconds=1)),
    )
    columns = "transaction_id country previous_time previous_country"
    expect("country_hop_alerts", ("hop", "FR", at(0), "DE"), columns=columns)


def test_card_testing_counts_distinct_declines_strictly_before_an_approval(
    tables, expect
):
    declines = [("a", 0), ("b", 1), ("b", 2), ("c", 3)]
    tables.add(
        "card_payments",
        *(
            make_payment_with_id(txn_id, at(m), status="DECLINED")
            for txn_id, m in declines
        ),
    )
    approvals = {
        "early": at(3),
        "first": at(4),
        "edge": at(10),
        "late": at(10, microseconds=1),
    }
    tables.add(
        "card_payments",
        *(make_payment_with_id(*approval) for approval in approvals.items()),
    )
    columns = "transaction_id declined_before first_decline_at"
    expect(
        "card_testing_alerts", ("first", 3, at(0)), ("edge", 3, at(0)), columns=columns
    )


def test_daily_spend_alerts_once_above_lowest_limit_with_cent_precision_at_any_magnitude(
    tables, expect
):
    limits = [
        ("C1", 0.3),
        ("C1", 9.0),
        ("C1", float("-inf")),
        ("RICH", 1e26),
        ("RICHER", 1e26),
    ]
    tables.add("cardholders", *(cardholder(*limit) for limit in limits))
    tables.add(
        "card_payments",
        *(
            make_payment_with_id(f"T{n}", at(0), amount=a)
            for n, a in enumerate([0.1, 0.2, 0.004, 0.005, 5.0])
        ),
        make_payment_with_id("declined", at(-1), status="DECLINED"),
        make_payment_with_id("other currency", at(1), currency=None),
        make_payment_with_id("huge", at(0), customer_id="RICH", amount=1e30),
        make_payment_with_id("at the limit", at(0), customer_id="RICHER", amount=1e26),
        make_payment_with_id("one cent more", at(1), customer_id="RICHER", amount=0.01),
    )
    expect(
        "running_spend_alerts",
        ("T3", 4, 0.31, 0.3),
        ("other currency", 1, 10.0, 0.3),
        ("huge", 1, 1e30, 1e26),
        ("one cent more", 2, 1e26, 1e26),
        columns="transaction_id payment_count running_total transaction_limit",
    )


def test_outlier_exceeds_five_times_trailing_week_mean_at_any_magnitude(tables, expect):
    for card, baseline, outlier in (
        ("A", 0.1, 0.51),
        ("B", 1e25, 1e30),
        ("C", 3e307, 1.6e308),
    ):
        tables.add(
            "card_payments",
            payment(at(days=-7, microseconds=-1), card_number=card, amount=1e300),
            *(
                payment(at(days=-7), card_number=card, amount=baseline)
                for _ in range(4)
            ),
            *(payment(at(-1), card_number=card, amount=baseline) for _ in range(4)),
            payment(at(0), card_number=card, amount=5 * baseline),
            payment(at(0), card_number=card, amount=outlier),
            payment(at(0), card_number=card, amount=outlier, currency=None),
        )
    expected = [(0.51, 8, 0.1), (1e30, 8, 1e25), (1.6e308, 8, 3e307)]
    expect("amount_outliers", *expected, columns="amount history_count history_mean")


def test_suppressed_alerts_do_not_extend_cooldown(tables, expect):
    tables.add("cardholders", cardholder(), cardholder())
    times = [at(0), at(0), at(59.99), at(60), at(119), None]
    tables.add(
        "card_payments",
        *(payment(time, amount=500.0) for time in times),
        payment(at(200)),
    )
    expect(
        "alert_cooldown", (at(0), 2), (at(60), 1), columns="event_time suppressed_count"
    )


def test_pairs_and_groups_duplicate_charges_within_two_minutes(tables, expect):
    charges = [
        ("b", at(0)),
        ("b", at(0)),
        ("a", at(2)),
        ("c", at(4)),
        ("d", at(6, microseconds=1)),
    ]
    tables.add(
        "card_payments",
        *(make_payment_with_id(*charge, currency=None) for charge in charges),
    )
    tables.add(
        "card_payments",
        make_payment_with_id("euros", at(1)),
        make_payment_with_id("x", at(1), status="DECLINED"),
    )
    expect(
        "duplicate_charges",
        ("a", "b"),
        ("a", "c"),
        columns="transaction_id_a transaction_id_b",
    )
    columns = "first_charge_at last_charge_at transaction_count overcharged_amount"
    expect("duplicate_charge_groups", (at(0), at(4), 3, 20.0), columns=columns)


def test_session_closes_with_microsecond_precision(tables, expect):
    closed_session_time = at(microseconds=500)
    open_session_time = at(microseconds=501)
    time_by_card = {
        "A": closed_session_time,
        "B": open_session_time,
        "C": at(35, microseconds=500),
    }
    tables.add(
        "card_payments",
        *(payment(time, card_number=card) for card, time in time_by_card.items()),
    )
    expect("card_sessions", ("A", closed_session_time, closed_session_time, 1, 0, 0))


def test_fraud_ring_counts_cards_devices_and_watchlisted_cards(tables, expect):
    edges = [
        ("A", "x"),
        ("B", "x"),
        ("B", "x"),
        ("B", "y"),
        ("C", "y"),
        ("C", "z"),
        ("D", "A"),
    ]
    card_device_pairs = [*edges, ("D", ""), ("A", ""), ("D", None), ("A", None)]
    tables.add(
        "card_payments",
        *(
            payment(card_number=c, device_id=d, payment_channel="MOBILE")
            for c, d in card_device_pairs
        ),
        payment(card_number="D", device_id="x"),
    )
    tables.add("watchlist_entries", entry("b"), entry("B"), entry("D"))
    expect("fraud_rings", *((card, "A", 3, 3, 1) for card in "ABC"))


def test_alerts_only_on_watchlist_entry_active_at_payment_time(tables, expect):
    inactive_entries = [
        entry(time=at(10), status="inactive"),
        entry(time=at(20), status="inactive"),
    ]
    tables.add(
        "watchlist_entries",
        *inactive_entries,
        *(entry(time=time) for time in (at(0), at(20), None)),
    )
    tables.add("card_payments", *map(payment, [at(-1), at(0), at(10), at(21), None]))
    columns = "event_time listed_since"
    expect("watchlist_as_of_alerts", (at(0), at(0)), (at(21), at(20)), columns=columns)


def test_entities_match_by_type_ignoring_case_and_spaces(tables, expect):
    entities = [
        ("d 1", " Device"),
        ("D1", "DEVICE"),
        ("D1", "card"),
        ("m1", "merchant"),
    ]
    tables.add("watchlist_entries", entry(" "))
    tables.add(
        "watchlist_entries",
        *(
            entry(entity_id, watch_type=watch_type)
            for entity_id, watch_type in entities
        ),
    )
    tables.add("card_payments", payment(card_number=""))
    columns = "watch_type watched_id entry_count"
    expect(
        "watchlist_entity_matches",
        ("DEVICE", "D1", 2),
        ("MERCHANT", "M1", 1),
        columns=columns,
    )


def test_limit_is_effective_from_its_update_until_next_change(tables, expect):
    tables.add("cardholders", cardholder(limit=5.0), cardholder(limit=7.0))
    updates = [
        update(at(10), limit=1.0),
        update(at(10), limit=50.0),
        update(at(20), limit=2.0),
    ]
    later_updates = [update(at(25), limit=2.0), update(at(30), "DELETE", limit=None)]
    tables.add("cardholder_updates", *updates, updates[0], *later_updates)
    tables.add(
        "card_payments",
        *(make_payment_with_id(f"T{m}", at(m)) for m in (9, 10, 20, 30)),
        make_payment_with_id("?", None),
    )
    expect(
        "high_value_alerts_as_of",
        *[("T9", 5.0, "SNAPSHOT"), ("T20", 2.0, "UPDATE"), ("?", 5.0, "SNAPSHOT")],
        columns="transaction_id transaction_limit limit_source",
    )
    expect(
        "cardholder_limit_history",
        ("C1", at(10), at(20), 50.0),
        ("C1", at(20), at(30), 2.0),
    )


def test_pending_payment_alerts_once_after_one_day_timeout(tables, warehouse, expect):
    def run_and_assert(batch: list[tuple], *expected_alerts: tuple) -> None:
        tables.add(
            "card_payments",
            *(
                make_payment_with_id(txn_id, time, status=status)
                for txn_id, time, status in batch
            ),
        )
        columns = "transaction_id pending_since due_at"
        expect(
            "stale_pending_alerts",
            *expected_alerts,
            columns=columns,
            root=warehouse.root,
        )

    pending_payments = [
        (txn_id, at(0), "PENDING")
        for txn_id in ("", "in time", "too late", "settled before")
    ]
    run_and_assert([("settled before", at(-9), "DECLINED")])
    run_and_assert(
        [
            *pending_payments,
            ("", at(9), "PENDING"),
            ("", at(9), None),
            ("lower case", at(0), "pending"),
        ]
    )
    run_and_assert(
        [("in time", at(days=1), "REVERSED"), ("too late", at(5, days=1), "APPROVED")]
    )
    overdue_alerts = [("", at(0), at(days=1)), ("too late", at(0), at(days=1))]
    run_and_assert([("clock", at(5, days=1, microseconds=1), None)], *overdue_alerts)
    run_and_assert(
        [("", at(days=2), "PENDING"), ("clock", at(days=9), None)], *overdue_alerts
    )
