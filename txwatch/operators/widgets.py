"""Datasets for the monitoring dashboard.

Strings are grouped without normalization, nulls form their own group, and currencies are never
mixed. Alert widgets take a stored alert table, or pre-aggregated alerts with a `copies` column.
Volume widgets take payments, or the output of `preaggregate_volume`.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count_distinct,
    desc,
    expr,
    floor,
    get,
    grouping_id,
    isnan,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from txwatch.functions import money
from txwatch.functions.text import full_name
from txwatch.functions.times import DAY, HOUR, time_bucket_start, utc_date
from txwatch.operators.ordered import with_rank
from txwatch.operators.payments import filter_with_event_time, with_event_time
from txwatch.storage.scratch import materialize

_TOTAL_AMOUNT_EXPR = "cents / 100 + rest"
_VOLUME_EXPRS = ("transaction_count", f"{_TOTAL_AMOUNT_EXPR} AS total_amount")


class Histogram(NamedTuple):
    """Equal-width amount buckets.

    Bucket 0 holds amounts below `low`, the last those at or above `high`, and -1 nulls and NaNs.
    """

    low: float = 0.0
    high: float = 500.0
    buckets: int = 10

    @property
    def bucket_number(self) -> Column:
        amount = col("amount")
        width = (self.high - self.low) / self.buckets
        bucket = (
            when(isnull(amount) | isnan(amount), -1)
            .when(amount < self.low, 0)
            .when(amount >= self.high, self.buckets + 1)
            .otherwise(floor((amount - self.low) / width) + 1)
        )
        return bucket.cast("int").alias("bucket_number")

    def edge(self, bucket: Column) -> Column:
        """Return the upper bound of a bucket."""
        return self.low + bucket * ((self.high - self.low) / self.buckets)


def preaggregate_volume(
    payments: DataFrame, histogram: Histogram = Histogram()
) -> DataFrame:
    """Aggregate payments in one scan to the coarsest grain that serves all five volume widgets."""
    dimensions = (
        "currency",
        "merchant_category",
        "payment_channel",
        "is_international",
    )
    return _preaggregate(payments, *dimensions, histogram.bucket_number)


def transaction_volume(payments: DataFrame) -> DataFrame:
    """Return the payment count, total amount and mean amount per currency."""
    mean_expr = f"try_divide({_TOTAL_AMOUNT_EXPR}, amounts) AS mean_amount"
    return _preaggregate(payments, "currency").selectExpr(
        "currency", *_VOLUME_EXPRS, mean_expr
    )


def volume_by(payments: DataFrame, dimension: str) -> DataFrame:
    """Return the payment count and total amount by `dimension` and currency."""
    return _preaggregate(payments, dimension, "currency").selectExpr(
        dimension, "currency", *_VOLUME_EXPRS
    )


def international_split(payments: DataFrame) -> DataFrame:
    """Return the count and share of international, domestic and unknown-scope payments."""
    scope = expr(
        """CASE is_international WHEN true THEN 'INTERNATIONAL' WHEN false THEN 'DOMESTIC'
           ELSE 'UNKNOWN' END AS payment_scope"""
    )
    scope_counts = _preaggregate(payments, scope).select(
        "payment_scope", "transaction_count"
    )
    return scope_counts.withColumn(
        "transaction_share", _share_of_total("transaction_count")
    )


def amount_distribution(
    payments: DataFrame, histogram: Histogram = Histogram()
) -> DataFrame:
    """Count payments per amount bucket. Pre-aggregated input must use the same histogram."""
    bucket = col("bucket_number")
    counts = _preaggregate(
        payments, bucket if _is_preaggregated(payments) else histogram.bucket_number
    )
    return counts.select(
        bucket,
        when(bucket > 0, histogram.edge(bucket - 1)).alias("lower_bound"),
        when(bucket.between(0, histogram.buckets), histogram.edge(bucket)).alias(
            "upper_bound"
        ),
        "transaction_count",
    )


def top_merchants(payments: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` merchants by payment count, each with its most frequent name."""
    name_counts = payments.groupBy("merchant_id", "merchant_name").count()
    name_sort_key = when(
        isnotnull("merchant_name"), struct(-col("count"), "merchant_name")
    )
    merchants = name_counts.groupBy("merchant_id").agg(
        F.min(name_sort_key)["merchant_name"].alias("merchant_name"),
        F.sum("count").alias("transaction_count"),
    )
    return _top_k(
        merchants, k, [desc("transaction_count"), asc("merchant_id")], "merchant_rank"
    )


def transactions_per_minute(
    minute_counts: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the counts of the closed one-minute windows that start in `[start, end)`."""
    in_range = (col("window_start") >= start) & (col("window_start") < end)
    return minute_counts.filter(in_range).select("window_start", "transaction_count")


def daily_volume(payments: DataFrame) -> DataFrame:
    """Return totals per day and currency: by category and channel, by each alone, and overall.

    The subtotals are rolled up from the detail, so the payments are aggregated only once.
    """
    group_keys = ["event_date", "currency"]
    dimensions = ["merchant_category", "payment_channel"]
    detail_totals = (
        filter_with_event_time(payments)
        .withColumn("event_date", utc_date("event_time"))
        .groupBy(*group_keys, *dimensions)
        .agg(
            *_volume_aggregates(),
            expr("count_if(status = 'DECLINED') AS declined_count"),
        )
    )
    grains = {
        "DETAIL": dimensions,
        "CATEGORY": dimensions[:1],
        "CHANNEL": dimensions[1:],
        "TOTAL": [],
    }
    return (
        detail_totals.groupingSets(
            [group_keys + grain_cols for grain_cols in grains.values()],
            *group_keys,
            *dimensions,
        )
        .agg(
            get(lit(list(grains)), grouping_id().cast("int")).alias("grain"),
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("declined_count").alias("declined_count"),
            money.total("total_amount").alias("total_amount"),
        )
        .select(
            *group_keys,
            "grain",
            *dimensions,
            "transaction_count",
            "declined_count",
            "total_amount",
        )
    )


def recent_payments(
    payments: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Return payments in the `lookback` period ending at `as_of`, whose alerts count as active."""
    return with_event_time(payments).filter(
        _is_recent(col("event_time"), as_of, lookback)
    )


def active_fraud_alerts(
    alerts: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Count fraud alerts for payments made in the `lookback` period ending at `as_of`."""
    return _count_recent_alerts(alerts, col("transaction_timestamp"), as_of, lookback)


def active_high_value_alerts(
    alerts: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Count high-value alerts for payments made in the `lookback` period ending at `as_of`.

    These alerts store the payment timestamp as a string, so it is parsed first.
    """
    return _count_recent_alerts(
        with_event_time(alerts), col("event_time"), as_of, lookback
    )


def alert_severity(fraud_alerts: DataFrame) -> DataFrame:
    """Count alerts per risk level."""
    return fraud_alerts.groupBy("risk_level").agg(_alert_count(fraud_alerts))


def alert_distribution(
    fraud_alerts: DataFrame, high_value_alerts: DataFrame
) -> DataFrame:
    """Return the count and share of alerts per alert type."""
    fraud_counts, high_value_counts = (
        alerts.groupBy("alert_type").agg(_alert_count(alerts))
        for alerts in (fraud_alerts, high_value_alerts)
    )
    return fraud_counts.union(high_value_counts).withColumn(
        "alert_share", _share_of_total("alert_count")
    )


def fraud_hotspots(fraud_alerts: DataFrame) -> DataFrame:
    """Rank payment locations by alert count. Ties share a rank."""
    by_location = fraud_alerts.groupBy("transaction_country", "transaction_city")
    counts = materialize(by_location.agg(_alert_count(fraud_alerts)))
    return with_rank(counts, "alert_count", "hotspot_rank")


def top_watchlist_matches(fraud_alerts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` watchlist ids by alert count."""
    matches = fraud_alerts.groupBy("watchlist_id").agg(
        _alert_count(fraud_alerts),
        count_distinct("transaction_id").alias("distinct_transactions"),
        F.max("transaction_timestamp").alias("last_payment_at"),
    )
    return _top_k(matches, k, [desc("alert_count"), asc("watchlist_id")], "match_rank")


def device_alerts(fraud_alerts: DataFrame) -> DataFrame:
    """Count alerts and distinct watchlisted cards per device."""
    return fraud_alerts.groupBy("device_id").agg(
        _alert_count(fraud_alerts), count_distinct("card_number").alias("card_count")
    )


def fraud_alerts_over_time(
    fraud_alerts: DataFrame, grain: timedelta = HOUR
) -> DataFrame:
    """Count alerts per `grain` of payment time. Null timestamps are grouped into one row."""
    bucket_start = time_bucket_start("transaction_timestamp", grain).alias("alert_hour")
    return fraud_alerts.groupBy(bucket_start).agg(_alert_count(fraud_alerts))


def risk_score_distribution(cardholders: DataFrame, width: int = 10) -> DataFrame:
    """Count customers per risk score band."""
    band = (floor(col("risk_score") / width) * width).alias("band_start")
    return cardholders.groupBy(band).agg(F.count("*").alias("customer_count"))


def high_risk_customers(cardholders: DataFrame, threshold: int = 70) -> DataFrame:
    """Rank all customers with a risk score of at least `threshold`. Ties share a rank."""
    high_risk = cardholders.filter(col("risk_score") >= threshold).select(
        "customer_id",
        full_name().alias("customer_name"),
        "email",
        "risk_score",
        "customer_segment",
        "transaction_limit",
    )
    return with_rank(high_risk, "risk_score", "risk_rank").select(
        "risk_rank", *high_risk.columns
    )


def customer_segments(cardholders: DataFrame) -> DataFrame:
    """Return the customer count, mean risk score and mean transaction limit per segment."""
    return cardholders.groupBy("customer_segment").agg(
        F.count("*").alias("customer_count"),
        avg("risk_score").alias("mean_risk_score"),
        money.mean("transaction_limit").alias("mean_transaction_limit"),
    )


def _is_preaggregated(df: DataFrame) -> bool:
    return "transaction_count" in df.columns


def _preaggregate(df: DataFrame, *dimensions: Column | str) -> DataFrame:
    cents, remainder = money.sum_cents_and_remainder("amount")
    counts = {
        "transaction_count": F.count("*"),
        "amounts": F.count(money.finite_or_null("amount")),
    }
    measures = counts | {"cents": cents, "rest": remainder}
    if _is_preaggregated(df):
        measures = {name: F.sum(name) for name in measures}
    return df.groupBy(*dimensions).agg(
        *(value.alias(name) for name, value in measures.items())
    )


def _volume_aggregates() -> list[Column]:
    return [
        F.count("*").alias("transaction_count"),
        money.total("amount").alias("total_amount"),
    ]


def _alert_count(alerts: DataFrame, name: str = "alert_count") -> Column:
    count = zeroifnull(F.sum("copies")) if "copies" in alerts.columns else F.count("*")
    return count.alias(name)


def _is_recent(time_col: Column, as_of: datetime, lookback: timedelta) -> Column:
    return (time_col > as_of - lookback) & (time_col <= as_of)


def _count_recent_alerts(
    alerts: DataFrame, time_col: Column, as_of: datetime, lookback: timedelta
) -> DataFrame:
    recent_alerts = alerts.filter(_is_recent(time_col, as_of, lookback))
    return recent_alerts.agg(
        lit(as_of).alias("as_of"), _alert_count(alerts, "active_alerts")
    )


def _share_of_total(count_col: str) -> Column:
    """Return each row's share of the column total.

    The window is unpartitioned, so use this only on small, fixed-size results.
    """
    return col(count_col) / F.sum(count_col).over(Window.partitionBy())


def _top_k(
    df: DataFrame, k: int, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )
