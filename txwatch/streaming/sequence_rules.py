"""Evaluate payment sequence rules on a stream, with exact results for arbitrarily late payments.

Keyed streaming state would send a hot card to a single task and require a watermark that drops
late payments. Instead, each rule stores its relevant payments in a state table. Each micro-batch
finds the time buckets it can affect, re-evaluates them as a batch query, and appends the diff to a
changelog (`ledger`): `change` is 1 for a raised alert and -1 for one retracted because of a late
payment. The active alerts do not depend on how the stream is split into batches.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    timestamp_micros,
    unix_date,
)

from txwatch.functions.columns import null_safe_join_condition
from txwatch.functions.times import DAY, to_microseconds, time_bucket_index, utc_date
from txwatch.operators import cooldown, patterns
from txwatch.operators.skew import join_dimension
from txwatch.storage.scratch import materialize
from txwatch.storage.versioned import VersionedTable
from txwatch.storage.warehouse import Table, Warehouse
from txwatch.streaming.runner import for_each_batch

_PAYMENT_REF_SCHEMA = "kafka_partition int, kafka_offset bigint, transaction_id string"
# Beyond this many days, pushing the day filter down to the Parquet reader no longer helps.
_MAX_DAY_FILTER_VALUES = 1000


class SequenceRule(ABC):
    """Base class for rules evaluated per `key` in time buckets of length `slot`.

    A payment can affect only its own key, in its own bucket and at most the next one.
    """

    ledger: ClassVar[Table]
    columns: ClassVar[str]
    key: ClassVar[str]
    slot: ClassVar[timedelta]

    @abstractmethod
    def relevant(self, payments: DataFrame) -> DataFrame:
        """Select the rows and columns to keep in state, which must include `event_time`."""

    @abstractmethod
    def detect(self, payments: DataFrame) -> DataFrame:
        """Detect alerts in the payments kept in state."""

    def alert_slot(self) -> Column:
        """Return the index of the time bucket that an alert belongs to."""
        return time_bucket_index("event_time", self.slot)

    def scope(self, new_payments: DataFrame, active_alerts: DataFrame) -> DataFrame:
        """Return the buckets to re-read per key; `judged` marks those to re-evaluate for alerts."""
        affected = new_payments.select(
            self.key, time_bucket_index("event_time", self.slot).alias("slot")
        )
        with_adjacent = affected.distinct().selectExpr(
            self.key,
            "stack(3, slot - 1, false, slot, true, slot + 1, true) AS (slot, judged)",
        )
        return with_adjacent.groupBy(self.key, "slot").agg(
            bool_or("judged").alias("judged")
        )

    def context(self, history: DataFrame, scope: DataFrame) -> DataFrame:
        """Return the history rows that fall within `scope`, joined with its columns."""
        bucketed = history.withColumn(
            "slot", time_bucket_index("event_time", self.slot)
        )
        return join_dimension(bucketed, scope, [self.key, "slot"])

    def changes(
        self, detected: DataFrame, active_alerts: DataFrame, scope: DataFrame
    ) -> DataFrame:
        """Diff detected against active alerts in the re-evaluated buckets; return changelog rows."""
        combined = detected.withColumn("change", lit(1)).unionByName(
            active_alerts.withColumn("change", lit(-1))
        )
        in_scope = combined.withColumn("slot", self.alert_slot()).join(
            scope.filter("judged"), [self.key, "slot"], "left_semi"
        )
        return _net_changes(in_scope.drop("slot"))


class CountryHops(SequenceRule):
    """Streaming `patterns.detect_country_hops`. A late payment can split a consecutive pair."""

    ledger = Table(
        "gold.country_hop_alerts", "A card presented in two countries within an hour"
    )
    columns = f"""{_PAYMENT_REF_SCHEMA}, card_number string, event_time timestamp_ltz, country string,
        previous_time timestamp_ltz, previous_country string"""
    key = "card_number"
    slot = patterns.HOP_WINDOW

    def relevant(self, payments: DataFrame) -> DataFrame:
        return patterns.filter_card_present(payments)

    def detect(self, payments: DataFrame) -> DataFrame:
        return patterns.detect_country_hops(payments, self.slot)


class CardTesting(SequenceRule):
    """Streaming `patterns.detect_card_testing`. A late decline can raise or update a past alert."""

    ledger = Table(
        "gold.card_testing_alerts", "An approval right after a run of declines"
    )
    columns = f"""{_PAYMENT_REF_SCHEMA}, card_number string, event_time timestamp_ltz,
        declined_before bigint, first_decline_at timestamp_ltz"""
    key = "card_number"
    slot = patterns.TESTING_WINDOW

    def relevant(self, payments: DataFrame) -> DataFrame:
        return patterns.filter_authorizations(payments)

    def detect(self, payments: DataFrame) -> DataFrame:
        return patterns.detect_card_testing(payments, self.slot)


class DuplicateCharges(SequenceRule):
    """Streaming `patterns.duplicate_charges`, raising one alert per pair."""

    ledger = Table(
        "gold.duplicate_charges", "One purchase charged under two transaction ids"
    )
    columns = """transaction_id_a string, transaction_id_b string, card_number string,
        merchant_id string, amount double, currency string"""
    key = "card_number"
    slot = patterns.DUPLICATE_WINDOW

    def relevant(self, payments: DataFrame) -> DataFrame:
        return patterns.filter_charges(payments).drop("customer_id")

    def detect(self, payments: DataFrame) -> DataFrame:
        return patterns.duplicate_charges(payments, self.slot)

    def changes(
        self, detected: DataFrame, active_alerts: DataFrame, scope: DataFrame
    ) -> DataFrame:
        """Return only newly detected pairs, since no later payment can invalidate a pair."""
        join_condition = null_safe_join_condition(
            "detected", "standing", detected.columns
        )
        new_alerts = detected.alias("detected").join(
            active_alerts.alias("standing"), join_condition, "left_anti"
        )
        return new_alerts.withColumn("change", lit(1))


@dataclass(frozen=True)
class DailySpend(SequenceRule):
    """Streaming `patterns.detect_daily_limit_breaches`, using each run's customer limits."""

    cardholders: DataFrame

    ledger = Table(
        "gold.running_spend_alerts", "A day's payments that together pass the limit"
    )
    columns = """customer_id string, currency string, event_date date, transaction_id string,
        payment_count bigint, running_total double, transaction_limit double"""
    key = "customer_id"
    slot = DAY

    def relevant(self, payments: DataFrame) -> DataFrame:
        return patterns.filter_charges(payments).drop("card_number", "merchant_id")

    def detect(self, payments: DataFrame) -> DataFrame:
        return patterns.detect_daily_limit_breaches(payments, self.cardholders)

    def alert_slot(self) -> Column:
        return unix_date("event_date").cast("long")

    def scope(self, new_payments: DataFrame, active_alerts: DataFrame) -> DataFrame:
        """Return only the days with a new payment, since days are evaluated independently."""
        days = new_payments.select(
            self.key, time_bucket_index("event_time", self.slot).alias("slot")
        )
        return days.distinct().withColumn("judged", lit(True))


@dataclass(frozen=True)
class Cooldown(SequenceRule):
    """Streaming `cooldown.apply_cooldown`. Suppressed alert counts are updated as they grow."""

    cardholders: DataFrame
    skew_from: DataFrame | None = None

    ledger = Table(
        "gold.cooled_down_alerts", "At most one high-value alert per customer and hour"
    )
    columns = f"{_PAYMENT_REF_SCHEMA}, customer_id string, event_time timestamp_ltz, suppressed_count bigint"
    key = "customer_id"
    slot = cooldown.COOLDOWN_PERIOD

    def relevant(self, payments: DataFrame) -> DataFrame:
        return cooldown.over_limit_payments(payments, self.cardholders, self.skew_from)

    def detect(self, payments: DataFrame) -> DataFrame:
        return cooldown.apply_cooldown(payments, self.slot)

    def scope(self, new_payments: DataFrame, active_alerts: DataFrame) -> DataFrame:
        """Return each run of consecutive buckets that contains a new alert.

        A new alert can shift every later notification, up to the customer's next inactive bucket.
        Each run is re-evaluated from `since`, the last notification before its first new alert.
        The window functions process only one row per customer and bucket.
        """
        bucket = time_bucket_index("event_time", self.slot)
        new_buckets = new_payments.groupBy(self.key, bucket.alias("slot")).agg(
            F.min("event_time").alias("new_at")
        )
        cooldown_buckets = active_alerts.join(
            new_buckets, self.key, "left_semi"
        ).select(
            self.key,
            explode(array(bucket, bucket + 1)).alias("slot"),
            col("event_time").alias("notified_at"),
        )
        buckets = (
            new_buckets.unionByName(cooldown_buckets, allowMissingColumns=True)
            .groupBy(self.key, "slot")
            .agg(
                F.min("new_at").alias("new_at"),
                F.max("notified_at").alias("notified_at"),
            )
        )
        row_number = F.row_number().over(Window.partitionBy(self.key).orderBy("slot"))
        run_window = Window.partitionBy(self.key, "stretch")
        prior_notified_at = expr("if(notified_at < new_at, notified_at, NULL)")
        return (
            buckets.withColumn("stretch", col("slot") - row_number)
            .withColumn("new_at", F.min("new_at").over(run_window))
            .withColumn("since", F.max(prior_notified_at).over(run_window))
            .filter(
                col("slot") >= time_bucket_index(coalesce("since", "new_at"), self.slot)
            )
            .select(self.key, "slot", lit(True).alias("judged"), "since")
        )

    def context(self, history: DataFrame, scope: DataFrame) -> DataFrame:
        return (
            super()
            .context(history, scope)
            .filter("since IS NULL OR event_time >= since")
        )


def run_rule(
    warehouse: Warehouse, payments: DataFrame, rule: SequenceRule
) -> DataFrame:
    """Update a rule's changelog from a stream of payments and return its active alerts."""
    relevant = rule.relevant(payments)
    with_day = relevant.withColumn("day", utc_date("event_time"))
    state_table = Table(
        rule.ledger.name.replace("gold.", "state."), "The payments that the rule needs"
    )
    history = warehouse.versioned(state_table, with_day.schema)
    changelog_table = replace(rule.ledger, bucket_by=rule.key)
    changelog = warehouse.versioned(changelog_table, f"{rule.columns}, change int")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id in changelog.versions():
            return
        # Sort by day so that later batches can skip unaffected days using Parquet statistics.
        history.append(batch.sortWithinPartitions("day"), batch_id)
        new_payments = history.read_version(batch_id).select(*relevant.columns)
        if batch_id == 0:
            changes = rule.detect(new_payments).withColumn("change", lit(1))
        else:
            keys = new_payments.select(rule.key).distinct()
            entries = changelog.near(keys).read()
            matching_entries = join_dimension(
                entries, keys, rule.key, "left_semi", spread_by=entries.columns
            )
            active_alerts = _net_changes(matching_entries).drop("change")
            scope = materialize(rule.scope(new_payments, active_alerts))
            context = rule.context(
                _prune_day_partitions(scope, rule.slot, history.read()), scope
            )
            detected = rule.detect(materialize(context.select(*relevant.columns)))
            changes = rule.changes(detected, active_alerts, scope)
        changelog.append(changes, batch_id)

    for_each_batch(with_day, warehouse, rule.ledger, process_batch)
    return get_active_alerts(changelog)


def get_active_alerts(changelog: VersionedTable) -> DataFrame:
    """Return the alerts in a changelog that were raised and not retracted."""
    entries = changelog.read()
    return (_net_changes(entries) if len(changelog.versions()) > 1 else entries).drop(
        "change"
    )


def _net_changes(entries: DataFrame) -> DataFrame:
    alert_columns = [column for column in entries.columns if column != "change"]
    return (
        entries.groupBy(*alert_columns)
        .agg(expr("int(sum(change)) AS change"))
        .filter("change != 0")
    )


def _prune_day_partitions(
    scope: DataFrame, bucket_size: timedelta, history: DataFrame
) -> DataFrame:
    start = col("slot") * to_microseconds(bucket_size)
    first_day, last_day = (
        utc_date(timestamp_micros(ts))
        for ts in (start, start + to_microseconds(bucket_size) - 1)
    )
    days = (
        scope.select(explode(sequence(first_day, last_day)))
        .distinct()
        .take(_MAX_DAY_FILTER_VALUES + 1)
    )
    if len(days) > _MAX_DAY_FILTER_VALUES:
        return history
    return history.filter(col("day").isin([day for (day,) in days]))
