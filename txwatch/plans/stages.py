"""Intermediate pipeline stages as batch queries, for tracing where a row was changed or dropped."""

from pyspark.sql import DataFrame, SparkSession

from txwatch.operators import alerts, payments, quality, watchlist
from txwatch.plans.inputs import Inputs
from txwatch.plans.shared_sql import FEED_CTES, LISTING_TIME_SQL, STORED_CTES
from txwatch.schemas import KAFKA_POSITION_COLUMNS

_PAYMENT = (*KAFKA_POSITION_COLUMNS, "transaction_id", "customer_id", "amount")
_ENRICHED = f"""
SELECT {", ".join(_PAYMENT)}, email AS customer_email,
    if(c.customer_id IS NULL, NULL, concat_ws(' ', first_name, last_name)) AS customer_name,
    transaction_limit"""


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each Kafka record's key and value to strings."""
    return Inputs(spark, data_dir).decoded_messages()


DECODE_ENVELOPE_SQL = f"""{FEED_CTES}
SELECT decode(message_key) AS key, value, kafka_topic AS topic, kafka_partition AS partition,
    kafka_offset AS "offset", timezone('UTC', kafka_timestamp) AS timestamp,
    timestamp_type AS timestampType
FROM decoded"""


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's JSON payload into columns without applying data quality rules."""
    parsed_df = payments.parse_transactions(decode_envelope(spark, data_dir))
    return parsed_df.drop("value", "is_object")


PARSE_TRANSACTIONS_SQL = f"{FEED_CTES} SELECT * EXCLUDE (value, payload) FROM messages"


def expect_or_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop parsed records missing a transaction ID, customer ID, card number or merchant ID."""
    return quality.expect_or_drop(
        parse_transactions(spark, data_dir), payments.PAYMENT_RULES
    )


EXPECT_OR_DROP_SQL = f"{FEED_CTES} SELECT * FROM accepted"


def expect_warn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each accepted payment with the warning rules it fails."""
    return quality.expect_warn(expect_or_drop(spark, data_dir), payments.PAYMENT_RULES)


EXPECT_WARN_SQL = f"{FEED_CTES} SELECT *, if(amount > 0, '', 'valid_amount') AS warnings FROM accepted"


def project_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse watchlist file lines into raw entries, including any rescued data."""
    lines_df = Inputs(spark, data_dir).read("watchlist_lines")
    return watchlist.project_watchlist(
        lines_df.withColumnRenamed("file_name", "source_file")
    )


def normalize_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase each watchlist entry's ID, status, risk level and action, and parse its timestamp."""
    return watchlist.normalize_watchlist(project_watchlist(spark, data_dir)).drop(
        "_rescued_data"
    )


NORMALIZE_WATCHLIST_SQL = f"""{FEED_CTES}
SELECT upper(watchlist_id) AS watchlist_id, watch_type, upper(status) AS status,
    upper(risk_level) AS risk_level, upper(action) AS action, reason_code, reason_description,
    reported_by, country, city, {LISTING_TIME_SQL} AS effective_from, file_name AS source_file
FROM lines WHERE NOT is_blank"""


def match_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join payments to watchlist entries on card number, including payments by unknown customers."""
    inputs = Inputs(spark, data_dir)
    matches_df = alerts.watchlist_matches(inputs.payments(), inputs.watchlist())
    return matches_df.select(
        *_PAYMENT, "event_time", "watchlist_id", "risk_level", "effective_from"
    )


MATCH_WATCHLIST_SQL = f"""{STORED_CTES}
SELECT {", ".join(_PAYMENT)}, event_time, watchlist_id, risk_level, effective_from
FROM payments JOIN watchlist ON card_number = watchlist_id"""


def enrich_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich payments with customer name, email and limit, dropping unmatched payments."""
    inputs = Inputs(spark, data_dir)
    return alerts.enrich_with_cardholders(
        inputs.payments().select(*_PAYMENT), inputs.cardholders()
    )


ENRICH_INNER_SQL = (
    f"{_ENRICHED} FROM card_payments JOIN cardholders c USING (customer_id)"
)


def enrich_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich payments with customer name, email and limit, keeping unmatched payments."""
    inputs = Inputs(spark, data_dir)
    return alerts.enrich_with_cardholders(
        inputs.payments().select(*_PAYMENT), inputs.cardholders(), "left"
    )


ENRICH_LEFT_SQL = (
    f"{_ENRICHED} FROM card_payments LEFT JOIN cardholders c USING (customer_id)"
)


def over_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched payments whose amount exceeds the customer's transaction limit."""
    return alerts.over_limit(enrich_left(spark, data_dir))


OVER_LIMIT_SQL = f"{ENRICH_LEFT_SQL} WHERE amount > transaction_limit"
