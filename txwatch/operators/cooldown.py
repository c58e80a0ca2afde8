"""At most one notification per customer in any stretch of time.

Whether an alert is notified depends on the last one that was, so a customer's alerts form a chain
that no window function can follow. A short chain is walked inside one row. A long one is followed
by pointer doubling, which spreads over the cluster and needs only logarithmically many passes.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from txwatch.functions.times import HOUR, shift_timestamp, time_bucket_index
from txwatch.operators.alerts import lowest_limits, over_limit
from txwatch.operators.ordered import with_running_aggregates, backward_fill
from txwatch.operators.payments import filter_with_event_time
from txwatch.operators.skew import join_dimension, min_hot_rows
from txwatch.schemas import KAFKA_POSITION_COLUMNS
from txwatch.storage.scratch import materialize

COOLDOWN_PERIOD = HOUR

_CUSTOMER_TIME_KEY = ["customer_id", "event_time"]


def over_limit_payments(
    payments: DataFrame, cardholders: DataFrame, skew_from: DataFrame | None = None
) -> DataFrame:
    """Each payment with an event time that raises a high-value alert, once."""
    limits = lowest_limits(cardholders)
    alerting = over_limit(
        join_dimension(payments, limits, "customer_id", skew_from=skew_from)
    )
    return filter_with_event_time(alerting).select(
        *KAFKA_POSITION_COLUMNS, "transaction_id", *_CUSTOMER_TIME_KEY
    )


def apply_cooldown(alerts: DataFrame, wait: timedelta = COOLDOWN_PERIOD) -> DataFrame:
    """The alerts at least `wait` after the last notified one, with how many each held back."""
    moments = alerts.select(*_CUSTOMER_TIME_KEY).distinct()
    busy = materialize(
        moments.groupBy("customer_id")
        .agg(count("*").alias("moments"), F.min("event_time").alias("event_time"))
        .filter(col("moments") > min_hot_rows(alerts.sparkSession))
        .select(*_CUSTOMER_TIME_KEY)
    )
    if busy.isEmpty():
        return _with_suppressed_counts(
            alerts, _throttle_by_array_scan(moments, wait), wait
        )

    def customers_of(how: str) -> DataFrame:
        return join_dimension(
            moments,
            busy.select("customer_id"),
            "customer_id",
            how,
            spread_by=["event_time"],
        )

    notified = _throttle_by_array_scan(customers_of("left_anti"), wait)
    notified = notified.union(
        _throttle_by_pointer_jumping(customers_of("left_semi"), busy, wait)
    )
    return _with_suppressed_counts(alerts, notified, wait)


def _throttle_by_array_scan(moments: DataFrame, wait: timedelta) -> DataFrame:
    """The notified moments of customers whose moments were counted and fit into one array."""

    def keep_if_due(notified: Column, moment: Column) -> Column:
        is_waiting = moment < shift_timestamp(try_element_at(notified, lit(-1)), wait)
        return when(is_waiting, notified).otherwise(array_append(notified, moment))

    in_order = sort_array(collect_list("event_time"))
    chain = aggregate(in_order, array().cast("array<timestamp_ltz>"), keep_if_due)
    chains = moments.groupBy("customer_id").agg(chain.alias("chain"))
    return chains.select("customer_id", explode("chain").alias("event_time"))


def _throttle_by_pointer_jumping(
    moments: DataFrame, first_moments: DataFrame, wait: timedelta
) -> DataFrame:
    """The notified moments of customers with any number of moments.

    Every moment points to the first one that is due after it. Each pass extends the known chain
    along the pointers and then doubles their length.
    """
    moments = materialize(moments)
    timeline = moments.select(
        "*",
        shift_timestamp("event_time", wait).alias("at"),
        lit(False).alias("is_candidate"),
    ).union(moments.select("*", "event_time", lit(True)))
    due = backward_fill(when(col("is_candidate"), col("event_time")))
    pointers = materialize(
        with_running_aggregates(
            timeline, ["customer_id"], ["at", "is_candidate"], target=due
        )
        .filter("NOT is_candidate AND target IS NOT NULL")
        .select(*_CUSTOMER_TIME_KEY, "target")
    )
    chain = first_moments
    while not pointers.isEmpty():
        onward = pointers.join(chain, _CUSTOMER_TIME_KEY, "left_semi").select(
            "customer_id", "target"
        )
        chain = materialize(chain.union(onward))
        second_leg = pointers.toDF("customer_id", "target", "further")
        doubled = join_dimension(
            pointers, second_leg, ["customer_id", "target"], spread_by=["event_time"]
        )
        pointers = materialize(
            doubled.selectExpr(*_CUSTOMER_TIME_KEY, "further AS target")
        )
    return chain


def _with_suppressed_counts(
    alerts: DataFrame, notified: DataFrame, wait: timedelta
) -> DataFrame:
    """Group the alerts under their notified moment, which lies in their slot or the one before."""
    slot = time_bucket_index("event_time", wait)
    waits = notified.select(
        "customer_id",
        explode(array(slot, slot + 1)).alias("slot"),
        col("event_time").alias("notified_at"),
    )
    moment = col("event_time")
    first = F.min(struct("event_time", *KAFKA_POSITION_COLUMNS, "transaction_id"))
    return (
        join_dimension(alerts.withColumn("slot", slot), waits, ["customer_id", "slot"])
        .filter(
            (moment >= col("notified_at"))
            & (moment < shift_timestamp("notified_at", wait))
        )
        .groupBy("customer_id", "notified_at")
        .agg(first.alias("first"), (count("*") - 1).alias("suppressed_count"))
        .select("customer_id", "first.*", "suppressed_count")
        .select(*alerts.columns, "suppressed_count")
    )
