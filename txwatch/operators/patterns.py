"""Fraud patterns detected across a sequence of payments.

Each pattern has two steps. The first selects the relevant payments and columns and also supports
streaming; the second detects the pattern in batch. Ties in event time are broken by Kafka
position.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    upper,
    when,
    zeroifnull,
)

from txwatch.functions import money
from txwatch.functions.money import Cents
from txwatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_interval_string,
    shift_timestamp,
    time_bucket_index,
    utc_date,
)
from txwatch.operators.alerts import lowest_limits
from txwatch.operators.ordered import (
    forward_fill,
    with_running_aggregates,
    total,
    with_trailing_sums,
    backward_fill,
)
from txwatch.operators.payments import CARD_PRESENT_CHANNELS, filter_with_event_time
from txwatch.operators.skew import join_dimension, join_many_to_many
from txwatch.schemas import KAFKA_POSITION_COLUMNS
from txwatch.storage.scratch import materialize

BURST_WINDOW = 5 * MINUTE
HOP_WINDOW = HOUR
TESTING_WINDOW = 10 * MINUTE
DUPLICATE_WINDOW = 2 * MINUTE

_EVENT_ORDER = ("event_time", *KAFKA_POSITION_COLUMNS)
_PURCHASE_KEY = ("card_number", "merchant_id", "amount", "currency")
_SLOT_KEY = ("purchase", "slot")


def detect_bursts(
    payments: DataFrame, window: timedelta = BURST_WINDOW, min_payments: int = 5
) -> DataFrame:
    """Return the windows, sliding by one minute, in which a card has at least `min_payments`."""
    return (
        _filter_near_dense_slots(payments, payments, window, min_payments)
        .groupBy(
            "card_number",
            F.window(
                "event_time", to_interval_string(window), to_interval_string(MINUTE)
            ),
        )
        .agg(
            count("*").alias("payments"),
            expr("count_if(status = 'DECLINED') AS declined"),
        )
        .filter(col("payments") >= min_payments)
        .selectExpr(
            "card_number",
            "window.start AS window_start",
            "window.end AS window_end",
            "payments AS transaction_count",
            "declined AS declined_count",
        )
    )


def filter_card_present(payments: DataFrame) -> DataFrame:
    """Return card-present payments with a known country."""
    is_card_present = upper("payment_channel").isin(*CARD_PRESENT_CHANNELS) & isnotnull(
        "country"
    )
    return filter_with_event_time(payments.filter(is_card_present)).selectExpr(
        *KAFKA_POSITION_COLUMNS,
        "transaction_id",
        "card_number",
        "event_time",
        "upper(country) AS country",
    )


def detect_country_hops(
    card_present_payments: DataFrame, window: timedelta = HOP_WINDOW
) -> DataFrame:
    """Return payments made within `window` of the card's previous one, but in another country."""
    previous = forward_fill(struct("event_time", "country"), includes_own_row=False)
    return (
        with_running_aggregates(
            card_present_payments, ["card_number"], _EVENT_ORDER, previous=previous
        )
        .filter("country != previous.country")
        .filter(col("event_time") <= shift_timestamp("previous.event_time", window))
        .selectExpr(
            *card_present_payments.columns,
            "previous.event_time AS previous_time",
            "previous.country AS previous_country",
        )
    )


def filter_authorizations(payments: DataFrame) -> DataFrame:
    """Return payments that were either approved or declined."""
    authorizations = filter_with_event_time(
        payments.filter("status IN ('APPROVED', 'DECLINED')")
    )
    return authorizations.select(
        *KAFKA_POSITION_COLUMNS, "transaction_id", "card_number", "event_time", "status"
    )


def detect_card_testing(
    authorizations: DataFrame, window: timedelta = TESTING_WINDOW, min_declines: int = 3
) -> DataFrame:
    """Return approvals that follow at least `min_declines` declined transactions within `window`.

    Avoids joining approvals to declines. Each declined transaction increments a running count
    until it leaves the window, and each approval reads the count as of its own event time.
    """
    is_decline = col("status") == "DECLINED"
    authorizations = materialize(
        _filter_near_dense_slots(
            authorizations, authorizations.filter(is_decline), window, min_declines
        )
    )
    approvals = (
        authorizations.filter(~is_decline)
        .drop("status")
        .withColumn("is_decline", lit(False))
    )
    declines = authorizations.filter(is_decline).withColumn(
        "slot", time_bucket_index("event_time", window)
    )
    # Duplicates of a transaction in one slot overlap in time, so merge them into one interval.
    intervals = declines.groupBy("card_number", "transaction_id", "slot").agg(
        F.min("event_time").alias("first"),
        shift_timestamp(F.max("event_time"), window).alias("ends"),
    )
    # Clip each interval to the end of the transaction's previous one to avoid double counting.
    previous_end = lag("ends").over(
        Window.partitionBy("card_number", "transaction_id").orderBy("slot")
    )
    count_deltas = intervals.withColumn(
        "starts", greatest("first", previous_end)
    ).selectExpr(
        "card_number",
        "stack(2, starts, 1, ends, -1) AS (event_time, step)",
        "true AS is_decline",
    )
    # The next decline to expire is the earliest one still in the window.
    expiries = declines.select(
        *KAFKA_POSITION_COLUMNS,
        "card_number",
        shift_timestamp("event_time", window).alias("event_time"),
        expr("event_time AS declined_at"),
        expr("true AS is_decline"),
    )
    timeline = approvals.unionByName(
        count_deltas, allowMissingColumns=True
    ).unionByName(expiries, allowMissingColumns=True)
    running_counts = with_running_aggregates(
        timeline,
        ["card_number"],
        ["event_time", "is_decline", *KAFKA_POSITION_COLUMNS],
        declined_before=total(col("step")),
        first_decline_at=backward_fill(col("declined_at")),
    )
    alerts = running_counts.filter(
        ~col("is_decline") & (col("declined_before") >= min_declines)
    )
    return alerts.drop("is_decline", "step", "declined_at")


def filter_charges(payments: DataFrame) -> DataFrame:
    """Return approved payments with a finite, positive amount."""
    approved = payments.filter((col("status") == "APPROVED") & money.is_spend("amount"))
    return filter_with_event_time(approved).select(
        "transaction_id", "customer_id", *_PURCHASE_KEY, *_EVENT_ORDER
    )


def detect_daily_limit_breaches(
    charges: DataFrame, cardholders: DataFrame
) -> DataFrame:
    """Return the first charge to take the total over the limit, per customer, currency and day."""
    limits = lowest_limits(
        cardholders.filter(isnotnull(money.finite_or_null("transaction_limit")))
    )
    partition_keys = ["customer_id", "currency", "event_date"]
    spending = join_dimension(charges, limits, "customer_id").select(
        "customer_id",
        "currency",
        utc_date("event_time").alias("event_date"),
        *_EVENT_ORDER,
        "transaction_id",
        "amount",
        "transaction_limit",
    )
    amount = Cents.of("amount")
    limit = Cents.of("transaction_limit")
    with_totals = with_running_aggregates(
        spending,
        partition_keys,
        _EVENT_ORDER,
        payment_count=total(lit(1)),
        exact=total(amount.exact),
        huge_before=total(amount.huge, includes_own_row=False),
    )
    total_before = Cents(col("exact") - amount.exact, zeroifnull("huge_before"))
    total_after = Cents(col("exact"), total_before.huge + amount.huge)
    was_within_limit = (col("payment_count") == 1) | ~total_before.exceeds(limit)
    running_total = total_after.per(1).alias("running_total")
    return with_totals.filter(total_after.exceeds(limit) & was_within_limit).select(
        *partition_keys,
        "transaction_id",
        "payment_count",
        running_total,
        "transaction_limit",
    )


def duplicate_charges(
    charges: DataFrame, window: timedelta = DUPLICATE_WINDOW
) -> DataFrame:
    """Return pairs of transactions that charge one card for the same purchase within `window`.

    Each charge is joined only to those in the same or the next time slot. Every pair within a slot
    is a match, so the cost is proportional to the output size. That is quadratic in the number of
    consecutive duplicates; for long sequences, use `duplicate_charge_groups`.
    """
    candidates = _find_duplicate_candidates(charges, window)
    earlier_charges = candidates.selectExpr(
        "purchase",
        "explode(array(slot, slot + 1)) AS slot",
        "transaction_id AS other_id",
        "last",
    )
    pairs = join_many_to_many(
        candidates.drop("last"),
        earlier_charges,
        _SLOT_KEY,
        spread_by=["transaction_id"],
    )
    return (
        pairs.filter("transaction_id != other_id")
        .filter(col("first") <= shift_timestamp("last", window))
        .selectExpr(
            "least(transaction_id, other_id) AS transaction_id_a",
            "greatest(transaction_id, other_id) AS transaction_id_b",
            "purchase.*",
        )
        .distinct()
    )


def duplicate_charge_groups(
    charges: DataFrame, window: timedelta = DUPLICATE_WINDOW
) -> DataFrame:
    """Return one row per session of duplicate charges for a purchase, with gaps up to `window`.

    `overcharged_amount` is the total of all but one transaction. Sessionization uses one row per
    time slot, so a charge that a terminal repeats millions of times is not sorted by a single task.
    """
    candidates = _find_duplicate_candidates(charges, window)
    slots = candidates.groupBy(*_SLOT_KEY).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    window_spec = Window.partitionBy("purchase").orderBy("slot")
    is_same_session = col("first") <= shift_timestamp(
        lag("last").over(window_spec), window
    )
    session_starts = slots.withColumn(
        "start", when(is_same_session, None).otherwise(col("first"))
    )
    sessions = session_starts.select(
        *_SLOT_KEY, F.max("start").over(window_spec).alias("first_charge_at")
    )
    return (
        join_dimension(candidates, sessions, _SLOT_KEY, spread_by=["transaction_id"])
        .groupBy("purchase", "first_charge_at")
        .agg(
            F.max("last").alias("last_charge_at"),
            count_distinct("transaction_id").alias("transaction_count"),
        )
        .filter("transaction_count > 1")
        .select("purchase.*", "first_charge_at", "last_charge_at", "transaction_count")
        .withColumn("overcharged_amount", expr("amount * (transaction_count - 1)"))
    )


def amount_outliers(
    payments: DataFrame,
    lookback: timedelta = 7 * DAY,
    factor: int = 5,
    min_history: int = 5,
) -> DataFrame:
    """Return payments above `factor` times the card's mean in that currency over `lookback`."""
    output_columns = [
        *KAFKA_POSITION_COLUMNS,
        "transaction_id",
        "card_number",
        "currency",
        "amount",
    ]
    spending = filter_with_event_time(payments.filter(money.is_spend("amount"))).select(
        *output_columns, "event_time"
    )
    amount = Cents.of("amount")
    with_history = with_trailing_sums(
        spending,
        ["card_number", "currency"],
        "event_time",
        lookback,
        history_count=lit(1),
        **amount._asdict(),
    )
    history_count = col("history_count")
    history_total = Cents(col("exact"), col("huge"))
    is_outlier = (history_count >= min_history) & amount.times(history_count).exceeds(
        history_total.times(factor)
    )
    history_mean = history_total.per(history_count).alias("history_mean")
    return with_history.filter(is_outlier).select(
        *output_columns, history_count, history_mean
    )


def _find_duplicate_candidates(charges: DataFrame, window: timedelta) -> DataFrame:
    """Find the few charges that share a purchase key with another within `window`, using one sort.

    Returns one row per `purchase`, time `slot` and transaction, with the `first` and `last` event
    times of its records.
    """
    charge = struct("transaction_id", "event_time")
    with_previous = with_running_aggregates(
        charges,
        _PURCHASE_KEY,
        _EVENT_ORDER,
        previous=forward_fill(charge, includes_own_row=False),
    )
    duplicates = with_previous.filter(
        col("event_time") <= shift_timestamp("previous.event_time", window)
    ).select(
        struct(*_PURCHASE_KEY).alias("purchase"), inline(array("previous", charge))
    )
    slot = time_bucket_index("event_time", window).alias("slot")
    candidates = duplicates.groupBy("purchase", slot, "transaction_id").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    return materialize(candidates)


def _filter_near_dense_slots(
    df: DataFrame, events: DataFrame, window: timedelta, min_count: int
) -> DataFrame:
    """Prefilter to rows that could share a `window` with `min_count` of their card's `events`.

    A window overlaps at most two time slots, so one of them must hold at least half of `min_count`.
    Such slots are rare, and only rows in or adjacent to them need further processing.
    """
    slot = time_bucket_index("event_time", window).alias("slot")
    dense_slots = (
        events.groupBy("card_number", slot)
        .count()
        .filter(2 * col("count") >= min_count)
    )
    candidate_slots = dense_slots.selectExpr(
        "card_number", "explode(sequence(slot - 1, slot + 1)) AS slot"
    )
    candidates = join_dimension(
        df.select("*", slot),
        materialize(candidate_slots),
        candidate_slots.columns,
        "left_semi",
    )
    return candidates.select(*df.columns)
