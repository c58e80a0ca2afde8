"""Alert rules for watchlisted cards and for payments above the customer's limit.

Both rules support batch and streaming input. Nothing is deduplicated: duplicate payment, watchlist
or customer rows produce duplicate alerts, and the outbox sends one message per `alert_id`.

The `skew_from` parameter is the payments as a stored table. Joins use it to detect hot customer
and card keys, which cannot be determined from a stream in advance.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from math import isqrt
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    timestamp_seconds,
    unix_micros,
    when,
)

from txwatch.functions.text import full_name
from txwatch.functions.times import (
    MINUTE,
    to_interval_string,
    to_microseconds,
    parse_iso_time,
    shift_timestamp,
    time_bucket_index,
)
from txwatch.operators.payments import with_processing_time, with_event_time
from txwatch.operators.skew import (
    find_hot_keys,
    join_dimension,
    join_many_to_many,
    replicate_per_salt,
    with_salt,
    salts_per_key,
)
from txwatch.operators.watchlist import listed_cards
from txwatch.operators.windows import LATENESS
from txwatch.schemas import (
    FRAUD_ALERT_SCHEMA,
    HIGH_VALUE_ALERT_SCHEMA,
    KAFKA_POSITION_COLUMNS,
)
from txwatch.session import shuffle_partitions

FRAUD = "FRAUD_WATCHLIST_MATCH"
HIGH_VALUE = "HIGH_VALUE_TRANSACTION"

# Spark never rebalances the partitions of a stateful query, so hot cards get extra salts there.
_SALTS_PER_HOT_SPLIT = 8

_PAYMENT_DETAIL_COLUMNS = (
    "card_number",
    "amount",
    "currency",
    "merchant_id",
    "merchant_name",
    "merchant_category",
    "transaction_type",
    "payment_channel",
    "device_id",
)
_ALERT_PAYMENT_COLUMNS = (
    "transaction_id",
    "customer_id",
    *_PAYMENT_DETAIL_COLUMNS,
    "city AS transaction_city",
    "country AS transaction_country",
)
_ENTRY_DETAIL_COLUMNS = (
    "watchlist_id",
    "watch_type",
    "risk_level",
    "action",
    "reason_code",
    "reason_description",
)


@dataclass(frozen=True)
class MatchConfig:
    """Options for the watchlist join. By default, an entry matches every payment on its card.

    Attributes:
        active_only: ignore entries whose status is not ACTIVE.
        effective_only: ignore entries that take effect after the payment.
        within: maximum time difference for a match. Without it, stream join state is unbounded.
        lateness: watermark delay for stream-stream joins. None never drops late rows.
        salts: number of salts for every card in Spark's native stream join, in case it becomes a
            hot key. Each entry is replicated once per salt. None derives it from the cluster size.
        hot_cards: larger salt counts for known hot cards, keyed by hash.
    """

    active_only: bool = False
    effective_only: bool = False
    within: timedelta | None = None
    lateness: timedelta | None = LATENESS
    salts: int | None = None
    hot_cards: Mapping[int, int] = field(default_factory=dict)

    def sized_for(
        self, spark: SparkSession, skew_from: DataFrame | None = None
    ) -> Self:
        """Return a copy with the salt counts resolved. They cannot change once a job has state."""
        num_salts = self.salts or isqrt(shuffle_partitions(spark))
        hot_keys = (
            {} if skew_from is None else find_hot_keys(skew_from, ["card_number"])
        )
        hot_cards = {
            card: splits * _SALTS_PER_HOT_SPLIT for card, splits in hot_keys.items()
        }
        return replace(self, salts=num_salts, hot_cards={**hot_cards, **self.hot_cards})


def match_watchlist(
    payments: DataFrame,
    watchlist: DataFrame,
    config: MatchConfig = MatchConfig(),
    skew_from: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join payments to watchlist entries where `card_number` exactly equals `watchlist_id`.

    Payments need their Kafka position and `event_time`, entries need `effective_from`, and the
    inputs must not share column names. A stream-stream join matches regardless of arrival order.
    It stores every input column in state, and the added `payment_clock` and `entry_clock` columns
    must reach the sink.
    """
    spark = watchlist.sparkSession
    entries = watchlist.filter("watchlist_id IS NOT NULL")
    if config.active_only:
        entries = entries.filter("status = 'ACTIVE'")
    join_keys = ["card_number"]
    entries = entries.withColumn("card_number", col("watchlist_id"))
    if config.within is not None:
        # Add a time slot to the join key to avoid pairing a payment with every entry for its card.
        join_keys.append("slot")
        payment_slot, entry_slots = _time_slots(config.within)
        payments = payments.select("*", payment_slot)
        entries = entries.select("*", entry_slots)
        if skew_from is not None:
            skew_from = with_event_time(skew_from).select("*", payment_slot)
    if entries.isStreaming:
        matches = _join_streams(
            payments, entries, join_keys, config.sized_for(spark, skew_from)
        )
    else:
        matches = join_many_to_many(
            payments,
            entries,
            join_keys,
            skew_from=skew_from,
            may_broadcast=may_broadcast,
        )
    if config.effective_only:
        matches = matches.filter("effective_from <= event_time")
    if config.within is not None:
        gap_micros = F.abs(unix_micros("event_time") - unix_micros("effective_from"))
        matches = matches.filter(gap_micros <= to_microseconds(config.within)).drop(
            "slot"
        )
    return matches


def watchlist_matches(
    payments: DataFrame,
    watchlist: DataFrame,
    config: MatchConfig = MatchConfig(),
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Match cleaned payments to watchlist entries, keeping only the columns fraud alerts need."""
    details = with_event_time(payments).selectExpr(
        *KAFKA_POSITION_COLUMNS, *_ALERT_PAYMENT_COLUMNS, "event_time"
    )
    return match_watchlist(details, select_entry_details(watchlist), config, skew_from)


def select_match_keys(payments: DataFrame) -> DataFrame:
    """Select the payment columns needed for matching and for the `with_payment_details` lookup."""
    key_columns = ("kafka_timestamp", "card_number", "event_time")
    return with_event_time(payments).select(*KAFKA_POSITION_COLUMNS, *key_columns)


def select_entry_details(watchlist: DataFrame) -> DataFrame:
    """Select the watchlist columns needed for matching and for fraud alerts."""
    return watchlist.selectExpr(
        *_ENTRY_DETAIL_COLUMNS,
        "status",
        "effective_from",
        "reported_by",
        "city AS watchlist_city",
        "country AS watchlist_country",
    )


def with_payment_details(matches: DataFrame, payments: DataFrame) -> DataFrame:
    """Join payment details onto `select_match_keys` matches, giving `watchlist_matches` rows."""
    details = payments.selectExpr(
        *KAFKA_POSITION_COLUMNS, *_ALERT_PAYMENT_COLUMNS
    ).drop("card_number")
    return matches.join(details, list(KAFKA_POSITION_COLUMNS))


def enrich_with_cardholders(
    df: DataFrame,
    cardholders: DataFrame,
    how: str = "inner",
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Add `customer_email`, `customer_name` and `transaction_limit` by exact `customer_id`."""
    customers = cardholders.select(
        "customer_id",
        col("email").alias("customer_email"),
        full_name().alias("customer_name"),
        "transaction_limit",
    )
    return join_many_to_many(df, customers, ["customer_id"], how, skew_from=skew_from)


def over_limit(enriched: DataFrame) -> DataFrame:
    """Keep rows whose amount is strictly above the limit, regardless of currency or status."""
    return enriched.filter("amount > transaction_limit")


def fraud_alerts(
    matches: DataFrame,
    cardholders: DataFrame,
    how: str = "inner",
    skew_from: DataFrame | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Build alerts from `watchlist_matches`. Use `how="left"` to include unknown customers."""
    alerts = enrich_with_cardholders(matches, cardholders, how, skew_from).selectExpr(
        "*",
        "concat_ws('-', 'FRAUD', transaction_id, watchlist_id) AS alert_id",
        f"'{FRAUD}' AS alert_type",
        "event_time AS transaction_timestamp",
        "effective_from AS watchlist_effective_from",
    )
    return with_processing_time(alerts, "alert_timestamp", clock).selectExpr(
        *FRAUD_ALERT_SCHEMA.names
    )


def high_value_alerts(
    payments: DataFrame,
    cardholders: DataFrame,
    skew_from: DataFrame | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Build one alert per payment and cardholder row whose limit the payment exceeds."""
    alerts = over_limit(
        enrich_with_cardholders(payments, cardholders, skew_from=skew_from)
    ).selectExpr(
        "*",
        "concat_ws('-', 'ALERT', transaction_id) AS alert_id",
        f"'{HIGH_VALUE}' AS alert_type",
        "amount AS transaction_amount",
    )
    return with_processing_time(alerts, "alert_timestamp", clock).selectExpr(
        *HIGH_VALUE_ALERT_SCHEMA.names
    )


def counted_fraud_alerts(
    payments: DataFrame, watchlist: DataFrame, cardholders: DataFrame
) -> DataFrame:
    """Return fraud alerts for reporting, with each row's alert count in `copies`.

    Duplicate watchlist and customer rows are pre-aggregated to avoid join fan-out.
    """
    entries = watchlist.groupBy(
        col("watchlist_id").alias("card_number"), "risk_level"
    ).agg(count("*").alias("entries"))
    cardholder_counts = cardholders.groupBy("customer_id").agg(
        count("*").alias("holders")
    )
    matches = join_dimension(payments, entries, "card_number")
    return join_dimension(
        matches, cardholder_counts, "customer_id", skew_from=payments
    ).select(
        lit(FRAUD).alias("alert_type"),
        "transaction_id",
        "card_number",
        expr("card_number AS watchlist_id"),
        "risk_level",
        "device_id",
        expr("city AS transaction_city"),
        expr("country AS transaction_country"),
        parse_iso_time("transaction_timestamp").alias("transaction_timestamp"),
        expr("entries * holders AS copies"),
    )


def counted_high_value_alerts(payments: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Return high-value alerts for reporting, with each row's alert count in `copies`."""
    limits = cardholders.groupBy("customer_id", "transaction_limit").agg(
        count("*").alias("copies")
    )
    return over_limit(join_dimension(payments, limits, "customer_id")).select(
        lit(HIGH_VALUE).alias("alert_type"), "transaction_timestamp", "copies"
    )


def lowest_limits(cardholders: DataFrame) -> DataFrame:
    """Return each customer's lowest transaction limit, which is their alert threshold."""
    return cardholders.groupBy("customer_id").agg(
        F.min("transaction_limit").alias("transaction_limit")
    )


def with_alert_flags(
    payments: DataFrame, watchlist: DataFrame, cardholders: DataFrame
) -> DataFrame:
    """Add the `raises_fraud` and `raises_high_value` flags, keeping one row per payment."""
    customers = lowest_limits(cardholders).withColumn("is_customer", lit(True))
    enriched = join_dimension(payments, listed_cards(watchlist), "card_number", "left")
    enriched = join_dimension(
        enriched, customers, "customer_id", "left", skew_from=payments
    )
    return enriched.select(
        *payments.columns,
        expr("(is_listed AND is_customer) IS TRUE AS raises_fraud"),
        expr("(amount > transaction_limit) IS TRUE AS raises_high_value"),
    )


def _time_slots(within: timedelta) -> tuple[Column, Column]:
    """Return `slot` columns for a payment's time bucket and every bucket an entry can match."""
    width = max(2 * within, MINUTE)
    first, last = (
        time_bucket_index(shift_timestamp("effective_from", offset), width)
        for offset in (-within, within)
    )
    entry_slots = explode(sequence(first, last))
    return time_bucket_index("event_time", width).alias("slot"), entry_slots.alias(
        "slot"
    )


def _join_streams(
    payments: DataFrame, entries: DataFrame, join_keys: list[str], config: MatchConfig
) -> DataFrame:
    payments = payments.withColumn("payment_clock", _clamp_watermark_time("event_time"))
    entries = entries.withColumn("entry_clock", _clamp_watermark_time("effective_from"))
    if config.lateness is not None:
        payments = payments.withWatermark(
            "payment_clock", to_interval_string(config.lateness)
        )
        entries = entries.withWatermark(
            "entry_clock", to_interval_string(config.lateness)
        )
    num_salts = greatest(
        salts_per_key(config.hot_cards, ["card_number"]), lit(config.salts)
    )
    matches = with_salt(payments, num_salts).join(
        replicate_per_salt(entries, num_salts), [*join_keys, "salt"]
    )
    if config.within is not None:
        # Spark needs the time range condition in this form to infer when it can evict state.
        seconds = int(config.within.total_seconds()) + 1
        payment_ts = col("payment_clock").cast("long")
        entry_ts = col("entry_clock").cast("long")
        matches = matches.filter(
            (payment_ts >= entry_ts - seconds) & (payment_ts <= entry_ts + seconds)
        )
    return matches.drop("salt")


def _clamp_watermark_time(time_column: str) -> Column:
    """Clamp a timestamp to at least one second past the Unix epoch, where watermarks start."""
    earliest = timestamp_seconds(lit(1))
    return when(col(time_column) < earliest, earliest).otherwise(col(time_column))
