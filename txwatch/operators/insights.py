"""Alert analytics for customers, merchants and alert rules.

The `screened` parameter always refers to payments returned by `alerts.with_alert_flags`.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from txwatch.functions import money
from txwatch.functions.times import (
    DAY,
    HOUR,
    to_microseconds,
    parse_iso_time,
    shift_timestamp,
    utc_date,
)
from txwatch.operators.payments import filter_with_event_time
from txwatch.operators.skew import join_dimension
from txwatch.schemas import KAFKA_POSITION_COLUMNS
from txwatch.storage.scratch import materialize


def customer_profiles(screened: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Return one row per known customer with their risk score and payment and alert metrics."""
    # Most payments raise no alert, so pre-aggregating leaves only a few rows per card for the
    # four distinct counts.
    alerted_id = F.expr(
        "if(raises_fraud OR raises_high_value, transaction_id, NULL) AS alerted_id"
    )
    pre_aggregated = screened.groupBy(
        "customer_id",
        "card_number",
        "country",
        alerted_id,
        "raises_fraud",
        "raises_high_value",
    ).agg(
        F.expr("count(*) AS payments"),
        F.expr("count_if(status = 'DECLINED') AS declined"),
        F.max(parse_iso_time("transaction_timestamp")).alias("latest"),
    )
    count_exprs = {
        "payment_count": "sum(payments)",
        "declined_count": "sum(declined)",
        "card_count": "count(DISTINCT card_number)",
        "country_count": "count(DISTINCT country)",
        "fraud_alert_count": (
            "count(DISTINCT if(raises_fraud, concat_ws('-', alerted_id, card_number), NULL))"
        ),
        "high_value_alert_count": "count(DISTINCT if(raises_high_value, alerted_id, NULL))",
    }
    activity = pre_aggregated.groupBy("customer_id").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
        F.max("latest").alias("last_payment_at"),
    )
    return (
        cardholders.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.max("risk_score").alias("risk_score"))
        .join(activity, "customer_id", "left")
        .fillna(0, list(count_exprs))
    )


def alert_digests(screened: DataFrame, top_n: int = 5) -> DataFrame:
    """Summarise alerts per customer and day, listing the `top_n` latest alerted transactions."""
    group_keys = ["customer_id", "alert_date"]
    transactions = materialize(
        filter_with_event_time(screened.filter("raises_fraud OR raises_high_value"))
        .withColumn("alert_date", utc_date("event_time"))
        .groupBy(*group_keys, "transaction_id")
        .agg(
            bool_or("raises_fraud").alias("is_fraud"),
            bool_or("raises_high_value").alias("is_high_value"),
            F.min("event_time").alias("earliest"),
            F.max("event_time").alias("latest"),
        )
    )
    totals = transactions.groupBy(*group_keys).agg(
        F.expr("count_if(is_fraud) AS fraud_transactions"),
        F.expr("count_if(is_high_value) AS high_value_transactions"),
        F.expr("count_if(is_fraud AND is_high_value) AS both_transactions"),
        F.expr("min(earliest) AS first_payment_at"),
        F.expr("max(latest) AS last_payment_at"),
    )
    # Spark pushes the row_number limit down to each task, before the shuffle.
    recency_window = Window.partitionBy(*group_keys).orderBy(
        desc("latest"), "transaction_id"
    )
    sorted_transactions = sort_array(collect_list(struct("place", "transaction_id")))
    latest_transactions = (
        transactions.withColumn("place", row_number().over(recency_window))
        .filter(col("place") <= top_n)
        .groupBy(*group_keys)
        .agg(sorted_transactions["transaction_id"].alias("latest_transactions"))
    )
    return totals.join(latest_transactions, group_keys)


def merchant_alert_rates(screened: DataFrame) -> DataFrame:
    """Compute each merchant's alert rate and its ratio to the overall alert rate."""
    merchants = materialize(
        screened.groupBy("merchant_id").agg(
            F.expr("count(*) AS payment_count"),
            F.expr("count_if(raises_fraud) AS fraud_payments"),
            F.expr("count_if(raises_high_value) AS high_value_payments"),
            F.expr("count_if(raises_fraud OR raises_high_value) AS alerted_payments"),
        )
    )
    return _with_rate(
        merchants, "alerted_payments", "payment_count", "alert_rate", "rate_ratio"
    )


def common_points_of_purchase(
    payments: DataFrame,
    watchlist: DataFrame,
    lookback: timedelta = 7 * DAY,
    min_cards: int = 2,
) -> DataFrame:
    """Find merchants where cards were used within `lookback` before first being watchlisted."""
    listings = watchlist.groupBy(F.expr("watchlist_id AS card_number")).agg(
        F.min("effective_from").alias("listed_at")
    )
    paid_at = col("event_time")
    is_exposed = (paid_at < col("listed_at")) & (
        paid_at >= shift_timestamp("listed_at", -lookback)
    )
    merchants = materialize(
        filter_with_event_time(
            join_dimension(payments, listings, "card_number", "left")
        )
        .groupBy("merchant_id", "card_number")
        .agg(bool_or(is_exposed).alias("is_exposed"))
        .groupBy("merchant_id")
        .agg(
            count("*").alias("card_count"),
            count_if("is_exposed").alias("exposed_cards"),
        )
    )
    exposure_rates = _with_rate(
        merchants, "exposed_cards", "card_count", "exposed_share", "lift"
    )
    return exposure_rates.filter(col("exposed_cards") >= min_cards)


def latest_verdicts(labels: DataFrame) -> DataFrame:
    """Return the latest `is_fraud` label per transaction, resolving ties as fraud."""
    latest_label = F.max(struct("decided_at", "is_fraud"))["is_fraud"]
    return labels.groupBy("transaction_id").agg(latest_label.alias("is_fraud"))


def rule_quality(screened: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each rule and rule combination."""
    transactions = (
        join_dimension(screened, latest_verdicts(labels), "transaction_id")
        .groupBy("transaction_id", "is_fraud")
        .agg(
            bool_or("raises_fraud").alias("listed"),
            bool_or("raises_high_value").alias("high"),
        )
    )
    rule_predicates = {
        "WATCHLIST": "listed",
        "HIGH_VALUE": "high",
        "EITHER": "(listed OR high)",
        "BOTH": "(listed AND high)",
    }
    confusion_matrices = [
        F.expr(f"""struct('{rule}' AS rule,
                count_if({predicate} AND is_fraud) AS true_positives,
                count_if({predicate} AND NOT is_fraud) AS false_positives,
                count_if(NOT {predicate} AND is_fraud) AS false_negatives,
                count_if(NOT {predicate} AND NOT is_fraud) AS true_negatives)""")
        for rule, predicate in rule_predicates.items()
    ]
    return (
        transactions.agg(array(*confusion_matrices).alias("matrices"))
        .select(inline("matrices"))
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS alert_precision",
            "try_divide(true_positives, true_positives + false_negatives) AS alert_recall",
        )
    )


def missed_fraud(screened: DataFrame, labels: DataFrame) -> DataFrame:
    """Summarise total and undetected confirmed fraud per merchant category and currency.

    Each transaction is deduplicated to its last-arriving record and counts as detected if any of
    its records raised an alert. Only approved amounts count as losses.
    """
    confirmed_fraud = latest_verdicts(labels).filter("is_fraud")
    loss = when((col("status") == "APPROVED") & money.is_spend("amount"), col("amount"))
    fields = struct("merchant_category", "currency", zeroifnull(loss).alias("loss"))
    transactions = (
        join_dimension(screened, confirmed_fraud, "transaction_id", "left_semi")
        .groupBy("transaction_id")
        .agg(
            max_by(fields, struct("kafka_timestamp", *KAFKA_POSITION_COLUMNS)).alias(
                "last"
            ),
            F.expr("NOT bool_or(raises_fraud OR raises_high_value) AS is_missed"),
        )
        .select("last.*", "is_missed")
    )
    return transactions.groupBy("merchant_category", "currency").agg(
        count("*").alias("fraud_transactions"),
        count_if("is_missed").alias("missed_transactions"),
        money.total("loss").alias("fraud_loss"),
        money.total(F.expr("if(is_missed, loss, 0)")).alias("missed_loss"),
    )


def source_quality(
    payments: DataFrame, watchlist: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute the mean ingestion delay and confirmed fraud rate per watchlist reporter.

    Entries are deduplicated by reporter and watchlist id, keeping the shortest delay.
    """
    cards = (
        join_dimension(payments, latest_verdicts(labels), "transaction_id", "left")
        .groupBy("card_number")
        .agg(bool_or("is_fraud").alias("is_fraud"))
    )
    delay_hours = (
        unix_micros("ingestion_timestamp") - unix_micros("effective_from")
    ) / to_microseconds(HOUR)
    listings = (
        watchlist.filter("watchlist_id IS NOT NULL")
        .groupBy("reported_by", "watchlist_id")
        .agg(F.min(delay_hours).alias("delay_hours"))
    )
    return (
        listings.join(cards, F.expr("watchlist_id = card_number"), "left")
        .groupBy("reported_by")
        .agg(
            F.expr("count(*) AS listed_ids"),
            F.expr("avg(delay_hours) AS mean_delay_hours"),
            F.expr("count(card_number) AS paying_cards"),
            F.expr("count(is_fraud) AS investigated_cards"),
            F.expr("count_if(is_fraud) AS fraud_cards"),
        )
        .withColumn("confirmed_share", try_divide("fraud_cards", "investigated_cards"))
    )


def limit_backtest(
    payments: DataFrame,
    cardholders: DataFrame,
    factors: Sequence[float] = (0.25, 0.5, 1.0, 2.0, 4.0),
) -> DataFrame:
    """Count the high-value alerts per customer segment with limits scaled by each factor."""
    limit_factor = explode(lit([float(factor) for factor in factors])).alias(
        "limit_factor"
    )
    scenario_keys = ["customer_segment", "limit_factor"]
    limits = cardholders.groupBy(
        "customer_id", "customer_segment", "transaction_limit"
    ).count()
    alert_counts = (
        join_dimension(payments, limits, "customer_id")
        .select("*", limit_factor)
        .filter("amount > transaction_limit * limit_factor")
        .groupBy(*scenario_keys, "customer_id")
        .agg(F.sum("count").alias("alerts"))
    )
    scenarios = (
        cardholders.select("customer_segment").distinct().select("*", limit_factor)
    )
    return (
        alert_counts.unionByName(scenarios, allowMissingColumns=True)
        .groupBy(*scenario_keys)
        .agg(
            F.expr("zeroifnull(sum(alerts)) AS alert_count"),
            F.expr("count(alerts) AS customer_count"),
        )
    )


def _with_rate(
    rows: DataFrame, numerator: str, denominator: str, rate_col: str, lift_col: str
) -> DataFrame:
    """Add `numerator / denominator` as `rate_col` and its ratio to the overall rate as `lift_col`."""
    overall_rate = rows.agg(try_divide(F.sum(numerator), F.sum(denominator))).scalar()
    rates = rows.withColumn(rate_col, col(numerator) / col(denominator))
    return rates.withColumn(lift_col, try_divide(rate_col, overall_rate))
