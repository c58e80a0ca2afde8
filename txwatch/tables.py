"""Warehouse table definitions, grouped by layer.

`bronze` holds raw feeds, `silver` cleaned records, `gold` alerts and aggregates, `state` job state
persisted between runs, and `replay` backtest output. The outbox, dashboard and models layers and
the rule ledgers are defined alongside the code that writes them.
"""

from functools import partial

from txwatch.storage.warehouse import Table

# Tables that the pipeline derives from bronze and can therefore rebuild.
_derived_table = partial(Table, is_derived=True)


def _make_upsert_table(name: str, comment: str, key: str) -> Table:
    return Table(name, comment, (key,), bucket_by=key)


RAW_MESSAGES = Table(
    "bronze.transactions", "Topic records as text, with their broker position"
)
RAW_WATCHLIST = Table(
    "bronze.watchlist", "Watchlist lines with their stray fields and file"
)
WATCHLIST_FIELDS = Table(
    "bronze.watchlist_fields", "Fields and types seen in watchlist files"
)
TYPED_WATCHLIST = Table(
    "bronze.typed_watchlist", "Watchlist lines with all discovered fields", grows=True
)
TYPED_COLUMNS = Table(
    "bronze.typed_columns", "The columns that each run added to typed_watchlist"
)
TYPED_COUNTS = Table(
    "bronze.typed_counts", "How many values of each field were typed or rescued"
)

PAYMENTS = _derived_table(
    "silver.transactions", "Parsed payments that pass the quality rules"
)
QUARANTINE = _derived_table(
    "silver.quarantine", "Rejected topic records, with the reason and raw text"
)
RECOVERED_PAYMENTS = _derived_table(
    "silver.recovered_transactions", "Rejected payments, repaired"
)
DISTINCT_PAYMENTS = _derived_table(
    "silver.distinct_transactions",
    "Payments without re-sent copies",
    bucket_by="digest",
)
WATCHLIST = _derived_table(
    "silver.watchlist", "Watchlist entries in upper case, with parsed times"
)
CORRECTED_PAYMENTS = Table(
    "silver.corrected_transactions", "Rejected payments, sent anew"
)
CURRENT_PAYMENTS = _make_upsert_table(
    "silver.current_transactions",
    "The latest version of each transaction",
    "transaction_id",
)
CURRENT_WATCHLIST = _make_upsert_table(
    "silver.current_watchlist", "The latest entry of each watched id", "watchlist_id"
)
# Not partitioned by key: every alert batch scans the full table, and one id can be heavily skewed.
CARDHOLDERS = Table(
    "silver.cardholders",
    "Customers with all changes applied, deletions marked",
    ("customer_id",),
)
LIMIT_HISTORY = Table("silver.limit_history", "The periods in which each limit applied")

FRAUD_ALERTS = _derived_table(
    "gold.fraud_alerts", "Payments made with a watchlisted card"
)
HIGH_VALUE_ALERTS = _derived_table(
    "gold.high_value_alerts", "Payments above their customer's limit"
)
MINUTE_COUNTS = _derived_table("gold.minute_counts", "Payments per closed minute")
SLIDING_COUNTS = _derived_table(
    "gold.sliding_counts", "Payments per closed sliding window"
)
ACTIVE_LISTING_ALERTS = Table(
    "gold.active_listing_alerts", "Payments made while listed as active"
)
NEAR_MATCHES = Table(
    "gold.near_matches", "Payments and entries of one card, close in time"
)
LISTED_CARDS = _make_upsert_table(
    "gold.listed_cards",
    "When each card was listed and what it had paid by then",
    "card_number",
)
VELOCITY_ALERTS = Table(
    "gold.velocity_alerts", "Windows in which one card paid very often"
)
CARD_SESSIONS = Table("gold.card_sessions", "Closed bursts of activity of each card")
STALE_PENDING_ALERTS = Table(
    "gold.stale_pending_alerts", "Payments that stayed pending too long"
)
FRAUD_RINGS = Table("gold.fraud_rings", "Cards that shared devices tie together")
DAILY_VOLUME = Table(
    "gold.daily_volume", "Daily totals with subtotals", ("event_date",)
)
DAILY_SKETCHES = Table(
    "gold.daily_sketches",
    "Mergeable summaries of each day's cards and devices",
    ("event_date",),
)

CARD_ARRIVALS = Table(
    "state.card_arrivals",
    "The card, arrival and status of every payment",
    bucket_by="card_number",
)
OPEN_WINDOW_PAYMENTS = Table(
    "state.open_windows", "Payments whose velocity windows are still open"
)
OPEN_SESSIONS = Table("state.open_sessions", "Bursts of activity that can still go on")
DECIDED_TRANSACTIONS = Table(
    "state.decided_transactions",
    "When each was settled or overdue",
    bucket_by="transaction_id",
)
WAITING_TRANSACTIONS = Table(
    "state.waiting_transactions", "Pending payments that are not yet due"
)
FREQUENT_ENTITIES = Table(
    "state.frequent_entities", "Fixed-size summaries of the busiest ids"
)

REPLAYED_COUNTS = Table(
    "replay.minute_counts", "Minute counts, with the run that closed each"
)
REPAIRED_COUNTS = Table(
    "replay.repaired_minute_counts",
    "Minute counts with late payments added",
    ("window_start",),
)
REPLAYED_MATCHES = Table(
    "replay.matches", "Watchlist matches, with the run that found each"
)
REPLAYED_ALERTS = Table(
    "replay.appended_alerts", "The alerts that each replayed update appended"
)
