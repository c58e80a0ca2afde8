"""Reports for fraud analysts: customers, merchants, rule quality and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from txwatch import tables
from txwatch.operators import insights, sketches
from txwatch.plans.inputs import Inputs
from txwatch.plans.shared_sql import STORED_CTES
from txwatch.storage.warehouse import Warehouse
from txwatch.streaming import merges


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's assigned risk score with their payment activity and alert counts.

    Helps identify stale scores that no longer reflect a customer's behaviour.
    """
    inputs = Inputs(spark, data_dir)
    return insights.customer_profiles(inputs.screened_payments(), inputs.cardholders())


CUSTOMER_RISK_PROFILE_SQL = f"""{STORED_CTES}, facts AS (
    SELECT customer_id, risk_score FROM cardholders
    UNION ALL BY NAME SELECT customer_id, card_number, country, status, event_time FROM payments
    UNION ALL BY NAME SELECT customer_id, alert_id AS fraud_id FROM fraud
    UNION ALL BY NAME SELECT customer_id, alert_id AS high_value_id FROM high_value
)
SELECT customer_id, max(risk_score) AS risk_score, count(card_number) AS payment_count,
    count(*) FILTER (status = 'DECLINED') AS declined_count,
    count(DISTINCT card_number) AS card_count, count(DISTINCT country) AS country_count,
    count(DISTINCT fraud_id) AS fraud_alert_count,
    count(DISTINCT high_value_id) AS high_value_alert_count, max(event_time) AS last_payment_at
FROM facts SEMI JOIN cardholders USING (customer_id) GROUP BY ALL"""


def customer_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize alerts per customer and day, listing the five latest transactions.

    Intended for customers with too many alerts for individual notifications.
    """
    return insights.alert_digests(Inputs(spark, data_dir).screened_payments())


CUSTOMER_ALERT_DIGEST_SQL = f"""{STORED_CTES}, transactions AS (
    SELECT customer_id, event_time::DATE AS alert_date, transaction_id,
        bool_or(alert_type LIKE 'FRAUD%') AS is_fraud, bool_or(alert_type LIKE 'HIGH%') AS is_high,
        min(event_time) AS earliest, max(event_time) AS latest
    FROM (FROM fraud UNION ALL BY NAME FROM high_value) WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT customer_id, alert_date, count(*) FILTER (is_fraud) AS fraud_transactions,
    count(*) FILTER (is_high) AS high_value_transactions,
    count(*) FILTER (is_fraud AND is_high) AS both_transactions,
    min(earliest) AS first_payment_at, max(latest) AS last_payment_at,
    list(transaction_id ORDER BY latest DESC, transaction_id)[:5] AS latest_transactions
FROM transactions GROUP BY ALL"""


def merchant_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's alert rate and its ratio to the overall alert rate.

    Raw counts would only highlight the largest merchants.
    """
    return insights.merchant_alert_rates(Inputs(spark, data_dir).screened_payments())


MERCHANT_ALERT_RATES_SQL = f"""{STORED_CTES}, flagged AS (
    SELECT merchant_id, (kafka_partition, kafka_offset) AS place,
        place IN (SELECT (kafka_partition, kafka_offset) FROM fraud) AS is_fraud,
        place IN (SELECT (kafka_partition, kafka_offset) FROM high_value) AS is_high
    FROM payments
)
SELECT merchant_id, count(*) AS payment_count, count(*) FILTER (is_fraud) AS fraud_payments,
    count(*) FILTER (is_high) AS high_value_payments,
    count(*) FILTER (is_fraud OR is_high) AS alerted_payments,
    alerted_payments / payment_count AS alert_rate,
    alert_rate / (SELECT nullif(count(*) FILTER (is_fraud OR is_high), 0) / count(*) FROM flagged)
        AS rate_ratio
FROM flagged GROUP BY merchant_id"""


def common_point_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where multiple cards were used in the week before being watchlisted.

    A high `lift` suggests the card details were compromised at that merchant.
    """
    inputs = Inputs(spark, data_dir)
    return insights.common_points_of_purchase(inputs.payments(), inputs.watchlist())


COMMON_POINT_OF_PURCHASE_SQL = f"""{STORED_CTES}, merchants AS (
    SELECT merchant_id, count(DISTINCT card_number) AS card_count,
        count(DISTINCT card_number)
            FILTER (event_time < listed_at AND event_time >= listed_at - INTERVAL 7 DAY)
            AS exposed_cards
    FROM timed
    LEFT JOIN (SELECT watchlist_id, min(effective_from) AS listed_at FROM watchlist GROUP BY ALL)
        ON card_number = watchlist_id
    GROUP BY ALL
)
SELECT *, exposed_cards / card_count AS exposed_share,
    exposed_share / (SELECT sum(exposed_cards) / sum(card_count) FROM merchants) AS lift
FROM merchants WHERE exposed_cards >= 2"""


def alert_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall on labelled payments for each alert rule and both combined.

    Shows whether a rule catches enough fraud to justify its false positives.
    """
    inputs = Inputs(spark, data_dir)
    return insights.rule_quality(
        inputs.screened_payments(), inputs.read("fraud_labels")
    )


ALERT_RULE_QUALITY_SQL = f"""{STORED_CTES}, verdicts AS (
    SELECT is_fraud, transaction_id IN (SELECT transaction_id FROM fraud) AS listed,
        transaction_id IN (SELECT transaction_id FROM high_value) AS high
    FROM fraud_labels SEMI JOIN card_payments USING (transaction_id)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY decided_at DESC, is_fraud DESC) = 1
), judged AS (
    SELECT is_fraud, unnest(['WATCHLIST', 'HIGH_VALUE', 'EITHER', 'BOTH']) AS rule,
        unnest([listed, high, listed OR high, listed AND high]) AS flagged
    FROM (FROM verdicts UNION ALL SELECT NULL, NULL, NULL)
)
SELECT rule, count(*) FILTER (flagged AND is_fraud) AS true_positives,
    count(*) FILTER (flagged AND NOT is_fraud) AS false_positives,
    count(*) FILTER (NOT flagged AND is_fraud) AS false_negatives,
    count(*) FILTER (NOT flagged AND NOT is_fraud) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS alert_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS alert_recall
FROM judged GROUP BY rule"""


def missed_fraud_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down losses from confirmed fraud that both rules missed, to guide new rules."""
    inputs = Inputs(spark, data_dir)
    return insights.missed_fraud(
        inputs.screened_payments(), inputs.read("fraud_labels")
    )


MISSED_FRAUD_LOSSES_SQL = f"""{STORED_CTES}, frauds AS (
    SELECT transaction_id FROM fraud_labels
    QUALIFY is_fraud AND row_number() OVER (
        PARTITION BY transaction_id ORDER BY decided_at DESC, is_fraud DESC) = 1
), transactions AS (
    SELECT *, if(status = 'APPROVED' AND isfinite(amount) AND amount > 0, amount, 0) AS loss,
        transaction_id NOT IN (
            SELECT transaction_id FROM fraud UNION SELECT transaction_id FROM high_value
        ) AS is_missed
    FROM payments SEMI JOIN frauds USING (transaction_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id
        ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) = 1
)
SELECT merchant_category, currency, count(*) AS fraud_transactions,
    count(*) FILTER (is_missed) AS missed_transactions, sum(loss) AS fraud_loss,
    sum(if(is_missed, loss, 0)) AS missed_loss
FROM transactions GROUP BY ALL"""


def watchlist_source_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean reporting delay and confirmed fraud rate for each watchlist source."""
    inputs = Inputs(spark, data_dir)
    return insights.source_quality(
        inputs.payments(), inputs.watchlist(), inputs.read("fraud_labels")
    )


WATCHLIST_SOURCE_QUALITY_SQL = f"""{STORED_CTES}, verdicts AS (
    SELECT * FROM fraud_labels
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY decided_at DESC, is_fraud DESC) = 1
), judged AS (
    SELECT card_number, is_fraud FROM payments JOIN verdicts USING (transaction_id)
), listings AS (
    SELECT reported_by, watchlist_id AS id,
        min(epoch_us(ingestion_timestamp) - epoch_us(effective_from)) / 3600000000 AS hours
    FROM watchlist WHERE watchlist_id IS NOT NULL GROUP BY ALL
), reporters AS (
    SELECT reported_by, count(*) AS listed_ids, avg(hours) AS mean_delay_hours,
        count(*) FILTER (id IN (SELECT card_number FROM payments)) AS paying_cards,
        count(*) FILTER (id IN (SELECT card_number FROM judged)) AS investigated_cards,
        count(*) FILTER (id IN (SELECT card_number FROM judged WHERE is_fraud)) AS fraud_cards
    FROM listings GROUP BY reported_by
)
SELECT *, fraud_cards / nullif(investigated_cards, 0) AS confirmed_share FROM reporters"""


def limit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and alerted customers per segment with limits scaled from 0.25x to 4x.

    Estimates the alert volume a limit change would cause before it is rolled out.
    """
    inputs = Inputs(spark, data_dir)
    return insights.limit_backtest(inputs.payments(), inputs.cardholders())


LIMIT_BACKTEST_SQL = """
SELECT customer_segment, limit_factor, count(p.customer_id) AS alert_count,
    count(DISTINCT p.customer_id) AS customer_count
FROM (SELECT *, unnest([0.25, 0.5, 1, 2, 4])::DOUBLE AS limit_factor FROM cardholders) c
LEFT JOIN card_payments p
    ON c.customer_id = p.customer_id AND amount > transaction_limit * limit_factor
GROUP BY ALL"""


def approx_distinct_cards(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate distinct card and device counts per category, daily and overall.

    Distinct counts are not additive, so each day is stored as a mergeable sketch.
    """
    daily_sketches_df = sketches.daily_sketches(Inputs(spark, data_dir).payments())
    return sketches.distinct_estimates(
        Warehouse(spark, root).upsert(tables.DAILY_SKETCHES, daily_sketches_df)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per category and currency.

    Useful for setting limits, which should be above nearly all legitimate payments.
    """
    return sketches.amount_quantiles(Inputs(spark, data_dir).payments())


def layer_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily typical, tail and maximum ingestion latency for Kafka, bronze and silver.

    Identifies the bottleneck stage when alerts are delayed.
    """
    return sketches.latency_quantiles(Inputs(spark, data_dir).payments())


def heavy_hitters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find cards, customers, devices and merchants that account for at least 0.5% of payments.

    These hot keys cause data skew in other jobs. State is stored as a fixed-size sketch.
    """
    payment_stream = Inputs(spark, data_dir).payment_stream()
    return sketches.heavy_hitters(
        merges.summarize_frequencies(Warehouse(spark, root), payment_stream)
    )
