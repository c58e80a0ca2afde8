"""Dashboard widget queries and the job that refreshes all widget tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from txwatch import dashboard, tables
from txwatch.operators import alerts, widgets, windows
from txwatch.plans.inputs import Inputs
from txwatch.plans.shared_sql import FINITE_TOTAL_SQL, STORED_CTES
from txwatch.session import in_parallel
from txwatch.storage.scratch import materialize
from txwatch.storage.warehouse import Warehouse

# End of the last day covered by the archived payments.
REPORTING_TIME = datetime(2025, 3, 17, tzinfo=UTC)


def transaction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment count, total amount and mean amount per currency.

    Non-finite amounts are counted but not summed, so one bad value cannot invalidate a metric.
    """
    return widgets.transaction_volume(Inputs(spark, data_dir).payments())


TRANSACTION_VOLUME_SQL = f"""
SELECT currency, count(*) AS transaction_count, {FINITE_TOTAL_SQL} AS total_amount,
    total_amount / count(*) FILTER (isfinite(amount)) AS mean_amount
FROM card_payments GROUP BY currency"""


def active_fraud_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Count fraud alerts for payments in the 24 hours ending at `as_of`.

    Alerts are never closed, so recency determines whether an alert is active.
    """
    data = Inputs(spark, data_dir)
    recent_payments = widgets.recent_payments(data.payments(), as_of)
    alerts_df = alerts.counted_fraud_alerts(
        recent_payments, data.watchlist(), data.cardholders()
    )
    return widgets.active_fraud_alerts(alerts_df, as_of)


ACTIVE_FRAUD_ALERTS_SQL = f"""{STORED_CTES}
SELECT TIMESTAMP '2025-03-17' AS as_of, count(*) AS active_alerts
FROM fraud WHERE event_time > '2025-03-16' AND event_time <= '2025-03-17'"""


def active_high_value_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Count high-value alerts for payments in the 24 hours ending at `as_of`.

    Alerts are never closed, so recency determines whether an alert is active.
    """
    data = Inputs(spark, data_dir)
    recent_payments = widgets.recent_payments(data.payments(), as_of)
    alerts_df = alerts.counted_high_value_alerts(recent_payments, data.cardholders())
    return widgets.active_high_value_alerts(alerts_df, as_of)


ACTIVE_HIGH_VALUE_ALERTS_SQL = f"""{STORED_CTES}
SELECT TIMESTAMP '2025-03-17' AS as_of, count(*) AS active_alerts
FROM high_value WHERE event_time > '2025-03-16' AND event_time <= '2025-03-17'"""


def alert_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud alerts by watchlist risk level to show the urgency of the alert queue."""
    return widgets.alert_severity(Inputs(spark, data_dir).counted_fraud_alerts())


ALERT_SEVERITY_SQL = (
    f"{STORED_CTES} SELECT risk_level, count(*) AS alert_count FROM fraud GROUP BY ALL"
)


def transactions_per_minute(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Count payments per closed one-minute window in the week ending at `as_of`."""
    payments = Inputs(spark, data_dir).payments()
    return windows.closed_minutes(payments, as_of - dashboard.TRAFFIC_RANGE, as_of)


TRANSACTIONS_PER_MINUTE_SQL = f"""{STORED_CTES}
SELECT window_start, transaction_count
FROM minutes WHERE window_start >= '2025-03-10' AND window_start < '2025-03-17'"""


def alert_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each alert type to show which rule drives the workload."""
    data = Inputs(spark, data_dir)
    return widgets.alert_distribution(
        data.counted_fraud_alerts(), data.counted_high_value_alerts()
    )


ALERT_DISTRIBUTION_SQL = f"""{STORED_CTES}
SELECT alert_type, count(*) AS alert_count, count(*) / sum(count(*)) OVER () AS alert_share
FROM (SELECT alert_type FROM fraud UNION ALL SELECT alert_type FROM high_value)
GROUP BY alert_type"""


def merchant_category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment count and total amount by merchant category and currency."""
    return widgets.volume_by(Inputs(spark, data_dir).payments(), "merchant_category")


MERCHANT_CATEGORY_VOLUME_SQL = f"""
SELECT merchant_category, currency, count(*) AS transaction_count, {FINITE_TOTAL_SQL} AS total_amount
FROM card_payments GROUP BY ALL"""


def payment_channel_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment count and total amount by payment channel and currency."""
    return widgets.volume_by(Inputs(spark, data_dir).payments(), "payment_channel")


PAYMENT_CHANNEL_BREAKDOWN_SQL = f"""
SELECT payment_channel, currency, count(*) AS transaction_count, {FINITE_TOTAL_SQL} AS total_amount
FROM card_payments GROUP BY ALL"""


def international_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of payments by scope: international, domestic or unknown."""
    return widgets.international_split(Inputs(spark, data_dir).payments())


INTERNATIONAL_SPLIT_SQL = """
SELECT CASE WHEN is_international THEN 'INTERNATIONAL' WHEN NOT is_international THEN 'DOMESTIC'
        ELSE 'UNKNOWN' END AS payment_scope,
    count(*) AS transaction_count, count(*) / sum(count(*)) OVER () AS transaction_share
FROM card_payments GROUP BY payment_scope"""


def amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of payment amounts in buckets of 50 up to 500.

    Refunds, amounts of 500 or more and missing amounts each get a bucket, so all payments count.
    """
    return widgets.amount_distribution(Inputs(spark, data_dir).payments())


AMOUNT_DISTRIBUTION_SQL = """
WITH buckets AS (
    SELECT n::INT AS number, if(n > 0, 50 * (n - 1), NULL)::DOUBLE AS lower_bound,
        if(n < 11, 50 * n, NULL)::DOUBLE AS upper_bound
    FROM range(12) numbers(n)
)
SELECT coalesce(number, -1) AS bucket_number, lower_bound, upper_bound,
    count(*) AS transaction_count
FROM card_payments LEFT JOIN buckets ON NOT isnan(amount)
    AND (number = 0 OR amount >= lower_bound) AND (number = 11 OR amount < upper_bound)
GROUP BY ALL"""


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by payment count, each with its most frequent name."""
    return widgets.top_merchants(Inputs(spark, data_dir).payments())


TOP_MERCHANTS_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, merchant_id))::INT AS merchant_rank, merchant_id,
    (SELECT merchant_name FROM card_payments n
     WHERE n.merchant_id = p.merchant_id AND merchant_name IS NOT NULL
     GROUP BY merchant_name ORDER BY count(*) DESC, merchant_name LIMIT 1) AS merchant_name,
    count(*) AS transaction_count
FROM card_payments p GROUP BY merchant_id QUALIFY merchant_rank <= 10"""


def fraud_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cities where watchlisted cards are used by alert count."""
    return widgets.fraud_hotspots(Inputs(spark, data_dir).counted_fraud_alerts())


FRAUD_HOTSPOTS_SQL = f"""{STORED_CTES}
SELECT country AS transaction_country, city AS transaction_city, count(*) AS alert_count,
    rank() OVER (ORDER BY count(*) DESC) AS hotspot_rank
FROM fraud GROUP BY country, city"""


def top_watchlist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten watchlisted cards by alert count (still in use or listed by mistake)."""
    return widgets.top_watchlist_matches(Inputs(spark, data_dir).counted_fraud_alerts())


TOP_WATCHLIST_MATCHES_SQL = f"""{STORED_CTES}
SELECT (row_number() OVER (ORDER BY count(*) DESC, watchlist_id))::INT AS match_rank, watchlist_id,
    count(*) AS alert_count, count(DISTINCT transaction_id) AS distinct_transactions,
    max(event_time) AS last_payment_at
FROM fraud GROUP BY watchlist_id QUALIFY match_rank <= 10"""


def device_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud alerts and watchlisted cards per device. A high card count is suspicious."""
    return widgets.device_alerts(Inputs(spark, data_dir).counted_fraud_alerts())


DEVICE_ALERTS_SQL = f"""{STORED_CTES}
SELECT device_id, count(*) AS alert_count, count(DISTINCT card_number) AS card_count
FROM fraud GROUP BY ALL"""


def fraud_alerts_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud alerts per hour of payment event time to show when a spike began."""
    return widgets.fraud_alerts_over_time(
        Inputs(spark, data_dir).counted_fraud_alerts()
    )


FRAUD_ALERTS_OVER_TIME_SQL = f"""{STORED_CTES}
SELECT date_trunc('hour', event_time) AS alert_hour, count(*) AS alert_count
FROM fraud GROUP BY ALL"""


def risk_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per ten-point risk score band."""
    return widgets.risk_score_distribution(Inputs(spark, data_dir).cardholders())


RISK_SCORE_DISTRIBUTION_SQL = """
SELECT (floor(risk_score / 10) * 10)::BIGINT AS band_start, count(*) AS customer_count
FROM cardholders GROUP BY ALL"""


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a risk score of at least 70, ranked by score."""
    return widgets.high_risk_customers(Inputs(spark, data_dir).cardholders())


HIGH_RISK_CUSTOMERS_SQL = """
SELECT rank() OVER (ORDER BY risk_score DESC) AS risk_rank, customer_id,
    concat_ws(' ', first_name, last_name) AS customer_name, email, risk_score, customer_segment,
    transaction_limit
FROM cardholders WHERE risk_score >= 70"""


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's size, mean risk score and mean limit to compare limits with risk."""
    return widgets.customer_segments(Inputs(spark, data_dir).cardholders())


CUSTOMER_SEGMENTS_SQL = """
SELECT customer_segment, count(*) AS customer_count, avg(risk_score) AS mean_risk_score,
    avg(transaction_limit) FILTER (isfinite(transaction_limit)) AS mean_transaction_limit
FROM cardholders GROUP BY ALL"""


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = REPORTING_TIME,
) -> DataFrame:
    """Overwrite all widget tables and return their row counts.

    All eighteen widgets use the same snapshot, so the metrics on a page are consistent.
    """
    data = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    payments = data.payments()
    watchlist = data.watchlist()
    cardholders = data.cardholders()
    summaries = in_parallel(
        spark,
        lambda: materialize(widgets.preaggregate_volume(payments)),
        lambda: materialize(
            alerts.counted_fraud_alerts(payments, watchlist, cardholders)
        ),
        lambda: materialize(alerts.counted_high_value_alerts(payments, cardholders)),
        lambda: windows.closed_minutes(
            payments, as_of - dashboard.TRAFFIC_RANGE, as_of
        ),
    )
    snapshot = dashboard.Snapshot(as_of, payments, *summaries, cardholders)
    return dashboard.refresh(warehouse, snapshot)


WIDGET_SQL = {
    "transaction_volume": TRANSACTION_VOLUME_SQL,
    "active_fraud_alerts": ACTIVE_FRAUD_ALERTS_SQL,
    "active_high_value_alerts": ACTIVE_HIGH_VALUE_ALERTS_SQL,
    "alert_severity": ALERT_SEVERITY_SQL,
    "transactions_per_minute": TRANSACTIONS_PER_MINUTE_SQL,
    "alert_distribution": ALERT_DISTRIBUTION_SQL,
    "merchant_category_volume": MERCHANT_CATEGORY_VOLUME_SQL,
    "payment_channel_breakdown": PAYMENT_CHANNEL_BREAKDOWN_SQL,
    "international_split": INTERNATIONAL_SPLIT_SQL,
    "amount_distribution": AMOUNT_DISTRIBUTION_SQL,
    "top_merchants": TOP_MERCHANTS_SQL,
    "fraud_hotspots": FRAUD_HOTSPOTS_SQL,
    "top_watchlist_matches": TOP_WATCHLIST_MATCHES_SQL,
    "device_alerts": DEVICE_ALERTS_SQL,
    "fraud_alerts_over_time": FRAUD_ALERTS_OVER_TIME_SQL,
    "risk_score_distribution": RISK_SCORE_DISTRIBUTION_SQL,
    "high_risk_customers": HIGH_RISK_CUSTOMERS_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
}
DASHBOARD_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{widget}' AS widget, '{page}' AS page, count(*) AS row_count"
    f" FROM ({WIDGET_SQL[widget]})"
    for page, page_widgets in dashboard.PAGES.items()
    for widget in page_widgets
)


def daily_volume_rollup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert daily totals by category and channel, with subtotals for each and a grand total.

    Dashboard filters query this rollup instead of scanning payments. Reruns replace affected dates.
    """
    totals = widgets.daily_volume(Inputs(spark, data_dir).payments())
    return Warehouse(spark, root).upsert(tables.DAILY_VOLUME, totals)


DAILY_VOLUME_ROLLUP_SQL = f"""{STORED_CTES}
SELECT event_time::DATE AS event_date, currency,
    ['DETAIL', 'CATEGORY', 'CHANNEL', 'TOTAL'][1 + grouping(merchant_category, payment_channel)]
        AS grain,
    merchant_category, payment_channel, count(*) AS transaction_count,
    count(*) FILTER (status = 'DECLINED') AS declined_count, {FINITE_TOTAL_SQL} AS total_amount
FROM timed GROUP BY event_date, currency, CUBE (merchant_category, payment_channel)"""
