"""Unsupervised anomaly scoring of payments against per-customer profiles.

A profile holds a customer's amount statistics and habits: the times of day, countries and devices
they use. Habits are counted in distinct days rather than payments, so a burst of fraudulent
payments cannot make its own device look familiar. Each feature of a payment gets a surprisal (its
negative log-likelihood under the profile), and the anomaly score is their sum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    ln,
    log1p,
    upper,
    when,
    zeroifnull,
)

from txwatch.functions import money
from txwatch.functions.times import parse_iso_time, utc_date, utc_hour
from txwatch.operators.payments import REMOTE_CHANNELS
from txwatch.operators.skew import join_dimension
from txwatch.schemas import KAFKA_POSITION_COLUMNS
from txwatch.storage.scratch import materialize
from txwatch.storage.warehouse import Table

PROFILES = Table(
    "models.customer_profiles", "Each customer's usual amount and variety of habits"
)
HABITS = Table(
    "models.customer_habits", "On how many days each customer used each value"
)

_HABIT_FEATURES = ("time", "place", "device")
# Prior strength: the payment count at which a customer's amounts weigh as much as their segment's.
_SEGMENT_PRIOR = 3.0
# Keeps the variance above zero for a customer who always pays the same amount.
_MIN_VARIANCE = 0.05
# Assumed number of unseen values that share the probability mass reserved for new behavior.
_NEW_VALUES = 10


def extract_features(payments: DataFrame) -> DataFrame:
    """Extract per-payment features. `size` is the log amount, mean-centered per currency."""
    is_remote = upper("payment_channel").isin(*REMOTE_CHANNELS)
    paid_at = coalesce(parse_iso_time("transaction_timestamp"), "kafka_timestamp")
    features = payments.select(
        *KAFKA_POSITION_COLUMNS,
        "transaction_id",
        "customer_id",
        coalesce(upper("currency"), lit("")).alias("currency"),
        ln(money.finite_or_null("amount")).alias("size"),
        utc_date(paid_at).alias("day"),
        floor(utc_hour(paid_at) / 6).cast("string").alias("time"),
        upper("country").alias("place"),
        # In-store terminals belong to the merchant, so a new one says nothing about the customer.
        when(is_remote, col("device_id")).alias("device"),
    )
    currency_means = materialize(
        features.groupBy("currency").agg(avg("size").alias("level"))
    )
    joined = join_dimension(features, currency_means, "currency")
    return joined.withColumn("size", expr("size - level")).drop("currency", "level")


def build_habits(features: DataFrame) -> DataFrame:
    """Count the distinct `days` of use per customer, `trait` and `value`."""
    return (
        features.unpivot(
            ["customer_id", "day"], list(_HABIT_FEATURES), "trait", "value"
        )
        .filter("value IS NOT NULL")
        .groupBy("customer_id", "trait", "value")
        .agg(count_distinct("day").alias("days"))
    )


def build_profiles(
    features: DataFrame, habits: DataFrame, cardholders: DataFrame
) -> DataFrame:
    """Build one fixed-size profile row per customer, regardless of their payment count."""
    segments = cardholders.groupBy("customer_id").agg(
        F.min("customer_segment").alias("segment")
    )
    customer_stats = materialize(
        features.groupBy("customer_id")
        .agg(
            expr("count(size) AS sizes"),
            expr("zeroifnull(sum(size)) AS size_sum"),
            expr("zeroifnull(sum(size * size)) AS square_sum"),
        )
        .join(segments, "customer_id", "left")
        .fillna("", "segment")
    )
    segment_stats = customer_stats.groupBy("segment").agg(
        expr("zeroifnull(try_divide(sum(size_sum), sum(sizes))) AS peer_size"),
        expr("zeroifnull(try_divide(sum(square_sum), sum(sizes))) AS peer_square"),
    )
    profiles = join_dimension(
        customer_stats, segment_stats, "segment", spread_by=["customer_id"]
    )
    return profiles.join(_compute_habit_diversity(habits), "customer_id").drop(
        "segment"
    )


def score(features: DataFrame, profiles: DataFrame, habits: DataFrame) -> DataFrame:
    """Compute leave-one-out anomaly scores for the payments the profiles were built from."""
    surprisals = {
        "amount_surprise": _amount_surprisal(),
        **{f"{habit}_surprise": _habit_surprisal(habit) for habit in _HABIT_FEATURES},
    }
    df = join_dimension(features, profiles, "customer_id")
    for habit in _HABIT_FEATURES:
        day_counts = habits.filter(col("trait") == habit).selectExpr(
            "customer_id", f"value AS {habit}", f"days AS days_with_{habit}"
        )
        df = join_dimension(
            df, day_counts, ["customer_id", habit], "left", skew_from=features
        )
    scored = df.select(
        *KAFKA_POSITION_COLUMNS,
        "transaction_id",
        "customer_id",
        *(zeroifnull(surprisal).alias(name) for name, surprisal in surprisals.items()),
    )
    return scored.withColumn("anomaly_score", expr(" + ".join(surprisals)))


def _compute_habit_diversity(habits: DataFrame) -> DataFrame:
    """Sum the day counts and count the values seen on only one day, per customer and feature."""
    aggregates = []
    for habit in _HABIT_FEATURES:
        matches_habit = col("trait") == habit
        aggregates += [
            F.sum(when(matches_habit, col("days"))).alias(f"{habit}_days"),
            count_if(matches_habit & (col("days") == 1)).alias(f"{habit}_one_offs"),
        ]
    return habits.groupBy("customer_id").agg(*aggregates)


def _amount_surprisal() -> Column:
    """Score the amount under Student's t (4 degrees of freedom) so outliers do not dominate."""
    log_amount = col("size")
    weight = col("sizes") - 1 + _SEGMENT_PRIOR
    mean = (col("size_sum") - log_amount + _SEGMENT_PRIOR * col("peer_size")) / weight
    mean_sq = (
        col("square_sum") - log_amount**2 + _SEGMENT_PRIOR * col("peer_square")
    ) / weight
    variance = greatest(mean_sq - mean**2, lit(_MIN_VARIANCE))
    return 2.5 * log1p((log_amount - mean) ** 2 / variance / 4)


def _habit_surprisal(habit: str) -> Column:
    """Score a habit feature. Unseen values score lower for customers with many one-off values."""
    days_with_value = zeroifnull(col(f"days_with_{habit}") - 1)
    other_days = col(f"{habit}_days") - 1
    novelty = col(f"{habit}_one_offs") + 1
    likelihood = (days_with_value + novelty / _NEW_VALUES) / (other_days + novelty)
    return when(isnotnull(habit), -ln(likelihood))
