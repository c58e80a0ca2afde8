"""Read cost of replaying notifications in batches. All customers and cards are synthetic."""

from random import Random

from tests.builders import at, cardholder, entry, payment
from tests.comparison import rows
from tests.costs import measured
from txwatch.plans.notifications import delivery_tally


def test_notification_batches_share_one_scan_of_customers_and_watchlist(spark, tables):
    num_rows = 2_000
    tables.add("cardholders", *(cardholder(f"C{n}") for n in range(num_rows)))
    tables.add("watchlist_entries", *(entry(f"CARD{n:04}") for n in range(num_rows)))
    tables.add(
        "card_payments", *(payment(at(days=day), amount=500.0) for day in (0, 5, 9))
    )
    # Spark broadcasts the smaller side of a join, so pad one payment that triggers no alert.
    padding = Random(0).randbytes(500_000).hex()
    tables.add("card_payments", payment(card_number="UNLISTED", merchant_name=padding))
    with measured(spark) as metrics:
        delivery_counts = rows(delivery_tally(spark, tables.folder))
    assert delivery_counts == [
        (sink, n, 1, 1, 0) for sink in ("fraud", "high_value") for n in range(3)
    ]
    # Three scans: customers once for each of the two sinks, and the watchlist for the fraud sink.
    assert metrics["inputRecords"] // num_rows == 3
