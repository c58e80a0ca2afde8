"""Alerting and screening jobs for the payment stream."""

from pyspark.sql import DataFrame, SparkSession

from txwatch import tables
from txwatch.functions.times import DAY
from txwatch.operators import alerts, screening
from txwatch.operators.alerts import MatchConfig
from txwatch.operators.payments import filter_with_event_time
from txwatch.plans.inputs import Inputs
from txwatch.plans.shared_sql import STORED_CTES
from txwatch.schemas import KAFKA_POSITION_COLUMNS
from txwatch.storage.warehouse import Warehouse
from txwatch.streaming import layers, merges
from txwatch.streaming.pending import raise_stale_pending_alerts
from txwatch.streaming.runner import NO_EMPTY_BATCHES, append_to_table


def fraud_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Join the payment and watchlist streams on card number and store an alert for each match.

    Either side may arrive first. Alerts are enriched with the customer's email address and the
    watchlist reason, so they can be acted on without further lookups.
    """
    inputs = Inputs(spark, data_dir)
    return layers.raise_fraud_alerts(
        Warehouse(spark, root),
        inputs.payment_stream(),
        inputs.watchlist_stream(),
        inputs.cardholders(),
        inputs.payments,
    )


FRAUD_ALERTS_SQL = f"""{STORED_CTES}
SELECT alert_id, alert_type, transaction_id, customer_id, customer_email, customer_name,
    card_number, amount, currency, merchant_id, merchant_name, merchant_category, transaction_type,
    payment_channel, device_id, city AS transaction_city, country AS transaction_country,
    event_time AS transaction_timestamp, watchlist_id, watch_type, risk_level, action, reason_code,
    reason_description, effective_from AS watchlist_effective_from, reported_by, watchlist_city,
    watchlist_country
FROM fraud"""


def high_value_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compare each new payment with its customer's limit, and store those that exceed it.

    Currency and status are ignored: limits have no currency, and a declined attempt is as strong a
    signal as an approved one.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    return layers.raise_high_value_alerts(
        warehouse, inputs.payment_stream(), inputs.cardholders()
    )


HIGH_VALUE_ALERTS_SQL = f"""{STORED_CTES}
SELECT alert_id, alert_type, transaction_id, customer_id, customer_email, customer_name,
    amount AS transaction_amount, transaction_limit, currency, merchant_name, merchant_category,
    transaction_type, payment_channel, city, country, is_international, transaction_timestamp,
    status
FROM high_value"""


def stale_pending_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store each pending payment that was not approved, declined or reversed within 24 hours.

    These payments hold customer funds, and many from one merchant indicate a broken integration.
    """
    payments = Inputs(spark, data_dir).payment_stream()
    return raise_stale_pending_alerts(Warehouse(spark, root), payments)


STALE_PENDING_ALERTS_SQL = f"""{STORED_CTES}, openings AS (
    SELECT transaction_id, customer_id, card_number, merchant_id, amount, currency,
        kafka_timestamp AS pending_since, kafka_timestamp + INTERVAL 24 HOUR AS due_at
    FROM payments WHERE status = 'PENDING'
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) = 1
)
SELECT * FROM openings o
ANTI JOIN payments p ON p.transaction_id = o.transaction_id AND kafka_timestamp <= due_at
    AND status IN ('APPROVED', 'DECLINED', 'REVERSED')
WHERE due_at < (SELECT max(kafka_timestamp) FROM payments) - INTERVAL 5 MINUTE"""


def retroactive_matches(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Summarize, per watchlisted card, the payments that arrived before its first watchlist entry.

    Cards are reported only after fraud has occurred, so these are the payments to dispute.
    """
    inputs = Inputs(spark, data_dir)
    return merges.trace_listed_cards(
        Warehouse(spark, root), inputs.payment_stream(), inputs.watchlist_stream()
    )


RETROACTIVE_MATCHES_SQL = f"""{STORED_CTES}
SELECT card_number, listed_at, count(*) AS earlier_payments,
    count(*) FILTER (status = 'APPROVED') AS approved_payments,
    min(kafka_timestamp) AS first_arrival, max(kafka_timestamp) AS last_arrival
FROM payments
JOIN (SELECT watchlist_id, min(ingestion_timestamp) AS listed_at FROM watchlist GROUP BY ALL)
    ON card_number = watchlist_id AND kafka_timestamp < listed_at
GROUP BY ALL"""


def time_bounded_matches(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Join each payment only to the watchlist entries that take effect within a day of it.

    The time bound lets Spark evict old join state, which the unbounded join keeps indefinitely.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    table = tables.NEAR_MATCHES
    payment_cols = [
        *KAFKA_POSITION_COLUMNS,
        "transaction_id",
        "card_number",
        "event_time",
    ]
    entries = inputs.watchlist_stream().filter("effective_from IS NOT NULL")
    matches = alerts.match_watchlist(
        filter_with_event_time(inputs.payment_stream()).select(*payment_cols),
        entries.select("watchlist_id", "effective_from", "risk_level"),
        layers.pin_match_config(
            warehouse, table, MatchConfig(within=DAY), inputs.payments()
        ),
    )
    stored_matches = append_to_table(matches, warehouse, table, NO_EMPTY_BATCHES)
    return stored_matches.select(*payment_cols, "effective_from", "risk_level")


TIME_BOUNDED_MATCHES_SQL = f"""{STORED_CTES}
SELECT kafka_partition, kafka_offset, transaction_id, card_number, event_time, effective_from,
    risk_level
FROM payments JOIN watchlist ON card_number = watchlist_id
WHERE event_time BETWEEN effective_from - INTERVAL 24 HOUR AND effective_from + INTERVAL 24 HOUR"""


def watchlist_as_of_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Alert only on payments made while their card's latest listing was active.

    This avoids the false positives that revoked and future-dated listings raise in `fraud_alerts`.
    """
    inputs = Inputs(spark, data_dir)
    return layers.screen_against_listings(
        Warehouse(spark, root), inputs.payment_stream(), inputs.watchlist()
    )


WATCHLIST_AS_OF_ALERTS_SQL = f"""{STORED_CTES}, listings AS (
    SELECT watchlist_id, effective_from AS listed_since, bool_or(status = 'ACTIVE') AS is_active
    FROM watchlist WHERE effective_from IS NOT NULL GROUP BY ALL
)
SELECT kafka_partition, kafka_offset, transaction_id, customer_id, card_number, event_time,
    max(listed_since) AS listed_since
FROM timed JOIN listings ON card_number = watchlist_id AND event_time >= listed_since
GROUP BY ALL HAVING arg_max(is_active IS TRUE, listings.listed_since)"""


def watchlist_entity_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that involve any watchlisted card, device, merchant or customer.

    Ids are compared ignoring case and spaces. This shows what the exact card number match misses.
    """
    inputs = Inputs(spark, data_dir)
    return screening.entity_matches(inputs.payments(), inputs.read("watchlist_entries"))


WATCHLIST_ENTITY_MATCHES_SQL = """
SELECT kafka_partition, kafka_offset, kind AS watch_type, transaction_id,
    upper(replace(id, ' ', '')) AS watched_id, count(*) AS entry_count
FROM (
    SELECT *, unnest(['CARD', 'DEVICE', 'MERCHANT', 'CUSTOMER']) AS kind,
        unnest([card_number, device_id, merchant_id, customer_id]) AS id
    FROM card_payments
)
JOIN watchlist_entries w ON upper(replace(w.watch_type, ' ', '')) = kind
    AND upper(replace(watchlist_id, ' ', '')) = upper(replace(id, ' ', ''))
WHERE replace(id, ' ', '') <> '' GROUP BY ALL"""


def high_value_alerts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that exceeded the limit in effect at their event time.

    Limits change, so audits and disputes need a point-in-time lookup instead of the current value.
    """
    inputs = Inputs(spark, data_dir)
    return screening.filter_over_limit_as_of(
        inputs.payments(), inputs.cardholders(), inputs.read("cardholder_updates")
    )


HIGH_VALUE_ALERTS_AS_OF_SQL = f"""{STORED_CTES}, dated AS (
    SELECT p.*, u.update_id, if(change_type = 'DELETE', NULL, u.transaction_limit) AS new_limit,
        (SELECT min(transaction_limit) FROM cardholders c WHERE c.customer_id = p.customer_id)
            AS old_limit
    FROM payments p LEFT JOIN cardholder_updates u
        ON p.customer_id = u.customer_id AND timezone('UTC', changed_at) <= event_time
    QUALIFY row_number() OVER (
        PARTITION BY kafka_partition, kafka_offset ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT kafka_partition, kafka_offset, transaction_id, customer_id, amount,
    if(update_id IS NULL, old_limit, new_limit) AS transaction_limit,
    if(update_id IS NULL, 'SNAPSHOT', 'UPDATE') AS limit_source
FROM dated WHERE amount > transaction_limit"""


def unknown_customer_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the payments of each customer id that is missing from the customer table.

    Both alert rules need a customer record, so neither fires, even for a watchlisted card.
    """
    inputs = Inputs(spark, data_dir)
    return screening.unknown_customers(
        inputs.payments(), inputs.watchlist(), inputs.cardholders()
    )


UNKNOWN_CUSTOMER_PAYMENTS_SQL = f"""{STORED_CTES}
SELECT customer_id, count(*) AS payment_count, count(DISTINCT card_number) AS card_count,
    count(*) FILTER (card_number IN (SELECT watchlist_id FROM watchlist)) AS listed_payments,
    min(kafka_timestamp) AS first_arrival, max(kafka_timestamp) AS last_arrival
FROM payments ANTI JOIN cardholders USING (customer_id) GROUP BY ALL"""
