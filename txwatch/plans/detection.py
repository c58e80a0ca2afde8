"""Jobs that detect fraud patterns spanning multiple payments."""

from pyspark.sql import DataFrame, SparkSession

from txwatch.operators import patterns
from txwatch.plans.inputs import Inputs
from txwatch.plans.shared_sql import STORED_CTES
from txwatch.storage.warehouse import Warehouse
from txwatch.streaming.sequence_rules import (
    CardTesting,
    Cooldown,
    CountryHops,
    DailySpend,
    DuplicateCharges,
    run_rule,
)
from txwatch.streaming.sessions import close_sessions
from txwatch.streaming.velocity import raise_velocity_alerts


def card_velocity_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store each five-minute window in which a card has at least five payments.

    Stolen cards tend to be used in rapid bursts, before they can be blocked.
    """
    return raise_velocity_alerts(
        Warehouse(spark, root), Inputs(spark, data_dir).payment_stream()
    )


CARD_VELOCITY_ALERTS_SQL = f"""{STORED_CTES}
SELECT card_number, window_start, window_end, count(*) AS transaction_count,
    count(*) FILTER (status = 'DECLINED') AS declined_count
FROM slides GROUP BY ALL HAVING count(*) >= 5"""


def card_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionize each card's payments, splitting on gaps over 30 minutes, and store the sessions.

    An analyst can then treat a session as one case.
    """
    return close_sessions(
        Warehouse(spark, root), Inputs(spark, data_dir).payment_stream()
    )


CARD_SESSIONS_SQL = f"""{STORED_CTES}, gaps AS (
    SELECT *,
        event_time - lag(event_time) OVER (PARTITION BY card_number ORDER BY event_time) AS gap
    FROM timed
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
        OVER (PARTITION BY card_number ORDER BY event_time) AS session
    FROM gaps
)
SELECT card_number, min(event_time) AS first_payment_at, max(event_time) AS last_payment_at,
    count(*) AS transaction_count, count(*) FILTER (status = 'DECLINED') AS declined_count,
    count(*) FILTER (is_international) AS international_count
FROM numbered GROUP BY card_number, session
HAVING last_payment_at + INTERVAL 30 MINUTE <= (FROM watermark)"""


def country_hop_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Alert when a card is used at a POS terminal or ATM in two countries within an hour.

    This impossible-travel pattern suggests that one of the payments used a cloned card.
    """
    payments = Inputs(spark, data_dir).payment_stream()
    return run_rule(Warehouse(spark, root), payments, CountryHops())


COUNTRY_HOP_ALERTS_SQL = f"""{STORED_CTES}
SELECT kafka_partition, kafka_offset, transaction_id, card_number, event_time,
    upper(country) AS country, lag(event_time) OVER w AS previous_time,
    lag(upper(country)) OVER w AS previous_country
FROM timed WHERE upper(payment_channel) IN ('POS', 'ATM') AND country IS NOT NULL
WINDOW w AS (PARTITION BY card_number ORDER BY event_time, kafka_partition, kafka_offset)
QUALIFY upper(country) <> previous_country AND event_time <= previous_time + INTERVAL 1 HOUR"""


def card_testing_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Alert on an approval that follows three or more declines of its card within ten minutes.

    This is typical of card testing, where stolen details are retried until a payment succeeds.
    """
    payments = Inputs(spark, data_dir).payment_stream()
    return run_rule(Warehouse(spark, root), payments, CardTesting())


CARD_TESTING_ALERTS_SQL = f"""{STORED_CTES}
SELECT a.kafka_partition, a.kafka_offset, a.transaction_id, a.card_number, a.event_time,
    count(DISTINCT d.transaction_id) AS declined_before, min(d.event_time) AS first_decline_at
FROM timed a JOIN timed d ON a.card_number = d.card_number
    AND d.event_time < a.event_time AND d.event_time >= a.event_time - INTERVAL 10 MINUTE
WHERE a.status = 'APPROVED' AND d.status = 'DECLINED'
GROUP BY ALL HAVING declined_before >= 3"""


def running_spend_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Alert on the payment that takes a customer's daily running total above their limit.

    This catches purchases split into smaller payments, which the per-payment rule misses.
    """
    inputs = Inputs(spark, data_dir)
    return run_rule(
        Warehouse(spark, root),
        inputs.payment_stream(),
        DailySpend(inputs.cardholders()),
    )


RUNNING_SPEND_ALERTS_SQL = f"""{STORED_CTES}, limits AS (
    SELECT customer_id, min(transaction_limit) AS transaction_limit
    FROM cardholders WHERE isfinite(transaction_limit) GROUP BY ALL
), summed AS (
    SELECT customer_id, currency, event_time::DATE AS event_date, transaction_id,
        count(*) OVER w AS payment_count, sum(amount::TEXT::DECIMAL(28, 2)) OVER w AS running_total,
        transaction_limit
    FROM timed JOIN limits USING (customer_id)
    WHERE status = 'APPROVED' AND isfinite(amount) AND amount > 0
    WINDOW w AS (PARTITION BY customer_id, currency, event_time::DATE
        ORDER BY event_time, kafka_partition, kafka_offset)
)
SELECT * REPLACE (running_total::DOUBLE AS running_total)
FROM summed WHERE running_total > transaction_limit::TEXT::DECIMAL(28, 2)
QUALIFY payment_count = min(payment_count) OVER (PARTITION BY customer_id, currency, event_date)"""


def alert_cooldown(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Throttle high-value alerts so that each customer's alerts are at least an hour apart.

    This prevents alert fatigue. Each emitted alert records how many it suppressed.
    """
    inputs = Inputs(spark, data_dir)
    rule = Cooldown(inputs.cardholders(), skew_from=inputs.payments())
    return run_rule(Warehouse(spark, root), inputs.payment_stream(), rule)


ALERT_COOLDOWN_SQL = f"""{STORED_CTES}, alerting AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id ORDER BY event_time, kafka_partition, kafka_offset) AS place
    FROM (SELECT DISTINCT kafka_partition, kafka_offset, transaction_id, customer_id, event_time
          FROM high_value WHERE event_time IS NOT NULL)
), waits AS (
    SELECT *, max(place) OVER (PARTITION BY customer_id ORDER BY epoch_us(event_time)
        RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) - place AS suppressed_count
    FROM alerting
), notified AS (
    SELECT * FROM waits WHERE place = 1
    UNION ALL
    SELECT w.* FROM notified n
    JOIN waits w ON w.customer_id = n.customer_id AND w.place = n.place + n.suppressed_count + 1
)
SELECT * EXCLUDE (place) FROM notified"""


def duplicate_charges(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find transaction pairs with the same card, merchant and amount, at most two minutes apart.

    Their ids differ, so deduplication misses them and the customer is charged twice.
    """
    payments = Inputs(spark, data_dir).payment_stream()
    return run_rule(Warehouse(spark, root), payments, DuplicateCharges())


DUPLICATE_CHARGES_SQL = f"""{STORED_CTES}, charges AS (
    SELECT * FROM timed WHERE status = 'APPROVED' AND isfinite(amount) AND amount > 0
)
SELECT DISTINCT a.transaction_id AS transaction_id_a, b.transaction_id AS transaction_id_b,
    card_number, merchant_id, amount, a.currency
FROM charges a JOIN charges b USING (card_number, merchant_id, amount)
WHERE a.transaction_id < b.transaction_id AND a.currency IS NOT DISTINCT FROM b.currency
    AND abs(epoch_us(a.event_time) - epoch_us(b.event_time)) <= 120000000"""


def duplicate_charge_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive duplicate charges into one case, with the amount to refund."""
    return patterns.duplicate_charge_groups(
        patterns.filter_charges(Inputs(spark, data_dir).payments())
    )


DUPLICATE_CHARGE_GROUPS_SQL = f"""{STORED_CTES}, gaps AS (
    SELECT *, (card_number, merchant_id, amount, currency) AS purchase,
        event_time - lag(event_time) OVER (PARTITION BY purchase ORDER BY event_time) AS gap
    FROM timed WHERE status = 'APPROVED' AND isfinite(amount) AND amount > 0
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 120 SECOND)
        OVER (PARTITION BY purchase ORDER BY event_time) AS run
    FROM gaps
)
SELECT card_number, merchant_id, amount, currency, min(event_time) AS first_charge_at,
    max(event_time) AS last_charge_at, count(DISTINCT transaction_id) AS transaction_count,
    amount * (transaction_count - 1) AS overcharged_amount
FROM numbered GROUP BY card_number, merchant_id, amount, currency, run
HAVING transaction_count > 1"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that exceed five times their card's trailing seven-day mean.

    This catches anomalous spending that stays below a high transaction limit.
    """
    return patterns.amount_outliers(Inputs(spark, data_dir).payments())


AMOUNT_OUTLIERS_SQL = f"""{STORED_CTES}
SELECT kafka_partition, kafka_offset, transaction_id, card_number, currency, amount,
    count(*) OVER w AS history_count, (sum(cents) OVER w)::DOUBLE / history_count AS history_mean
FROM (SELECT *, amount::TEXT::DECIMAL(28, 2) AS cents
      FROM timed WHERE isfinite(amount) AND amount > 0)
WINDOW w AS (PARTITION BY card_number, currency ORDER BY event_time
    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW EXCLUDE GROUP)
QUALIFY history_count >= 5 AND cents * history_count > 5 * sum(cents) OVER w"""
